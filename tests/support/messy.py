"""A small, deliberately corrupted set of input tables. All data is synthetic.

Keys are drawn from small pools so that duplicates, ambiguous links and near matches are frequent.
"""

import csv
import io
from datetime import UTC, datetime, timedelta
from random import Random

from tests.support import files, reading
from tests.support.files import DateSerial
from tests.support.loading import OWN_NAME
from tests.support.tables import DAY, MORNING, barcode, good

CODES = [f"{number:06d}" for number in range(1, 13)]
EDGE_CASE_CODES = [
    "",
    " ",
    "3",
    "004",
    " 5\t",
    "6.0",
    "7_2",
    "1 2",
    "_5",
    "999000008",
    "9200013",
    "нет",
]
COMPETITOR_CODES = [
    "A1",
    "A2",
    "A3",
    "a1",
    "A1 ",
    "",
    "77",
    "77.0",
    "Б-4",
    "A2:1",
    "A3.0:0",
]
BARCODES = ["4600001", "4600002", "4600003", " 4600001", "", " ", "\t"]
SELLERS = ["Альфа", "Бета", "Gamma", "Альфа ", "Бета\t", "", "11", "12", " 13"]
NAMES = [
    "Аспирин 500 мг",
    "аспирин  500мг",
    " Аспирин 500 мг",
    "Аспирин 50 мг",
    "Йод",
    "Ян",
    "",
]
MANUFACTURERS = ["Завод", "Завод\xa0", "Lab", ""]
KEYS = ["1", "2", "3", "4"]
SHEETS = ["Север", "Юг", "втяжка"]
AMOUNTS = [
    0.0,
    -3.0,
    0.004,
    1.005,
    12.5,
    41.5,
    83.0,
    99.999,
    100.0,
    200.01,
    450.0,
    1900.0,
    1e16,
]
EDGE_CASE_NUMBERS = [
    "",
    " 12.5\xa0",
    "12,5",
    "1e2",
    "NaN",
    "inf",
    "12d",
    "1 250",
    "+.5",
    "5.",
    "1e999",
    "٣",
]
_DAY_FIRST_DATES = [
    "15.03.2024",
    "5.3.2024",
    "16.03.2024",
    "31.02.2024",
    "15.03.24",
    " 15.03.2024",
    "",
]
_TIMES = [" 09:00:00", " 9:5:7", " 23:59:59", " 24:00:00", " 09:00", ""]


class MessyDataGenerator:
    """Generates the input tables deterministically for a given seed."""

    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, list]:
        return self._catalog() | self._stores() | self._inbox()

    def _mostly(
        self, typical: list, edge_cases: list, typical_probability: float = 0.8
    ):
        return self.pick(
            typical if self.random.random() < typical_probability else edge_cases
        )

    def _code(self):
        return self._mostly(CODES, EDGE_CASE_CODES, 0.6)

    def _day(self):
        return DAY + timedelta(self.random.randint(-5, 4))

    def _amount(self):
        return self._mostly(
            [self.random.randint(40, 130), 100], [None, *AMOUNTS[:2], 41.5, 1900]
        )

    def _number_text(self):
        return self._mostly([repr(amount) for amount in AMOUNTS], EDGE_CASE_NUMBERS)

    def _catalog(self) -> dict[str, list]:
        pick = self.pick
        price_list_ids = [*range(1, 10), None, 99]
        formats = [
            (None, "eprica", None, None, 1),
            ("void", None, "", "", 1),
            ("old", "gone"),
        ]
        for layout in reading.LAYOUTS:
            id1_pool = {
                "mapteka": ["a.csv", "b.csv", "A.CSV"],
                "top1000": ["3", " 6", "0005", "итог", None],
                "sklit_client": ["11", "12", " 13", "011", None],
                "medlineklg": [*SELLERS[:4], OWN_NAME],
            }.get(layout, [*SELLERS[:6], None])
            formats.append((f"<{layout}>", layout.upper(), id1_pool[0], "3", 1))
            for _ in range(7):
                layout_name = self._mostly([layout], ["zeta"], 0.85)
                id2_pool = ["1", "1", "6 ", "", None]
                formats.append(
                    (
                        f"<{layout}>",
                        layout_name,
                        pick(id1_pool),
                        pick(id2_pool),
                        pick(price_list_ids),
                    )
                )
        formats += self.random.sample(formats, 20)
        products = [good(product_id) for product_id in range(1, 12)]
        products += [
            good(13, "2-00013"),
            good(14, "000001"),
            (15, None, 14745601, 14745601),
        ]
        products += [(12, "000012", 14745601, 7), (16, "000002"), (17, "")]
        products += [
            barcode(
                100 + n, pick([*BARCODES[:3], None]), pick([1, 2, 12, 15, 98, None])
            )
            for n in range(9)
        ]
        costs = [50, "50.01", 100, 250, 251, 1000, 1001, 0, None, -20]
        owners = [
            (1, 1),
            (1, 2),
            (2, 1),
            (2, 1),
            (3, None),
            (None, 1),
            (4, 1),
            (3, 1),
            (2, 2),
        ]
        return {
            "feed_formats": formats,
            "products": products,
            "product_costs": [*enumerate(costs, 1), (14, 100), (98, 5)],
            "competitors": [
                (1, "Альфа"),
                (2, "Альфа Юг"),
                (3, "АЛЬФА"),
                (5, None),
                (6, "B[ae]ta"),
            ],
            "price_lists": [
                (n, *owner, pick([None, self._day()]))
                for n, owner in enumerate(owners, 1)
            ],
        }

    def _stores(self) -> dict[str, list]:
        pick, ids = self.pick, [*range(1, 18), 98]
        numeric_key_platforms = ["iacsv", "farmnet", "sklit_client", "medlineklg"]
        by_code = {
            (pick(ids), pick(COMPETITOR_CODES), pick([1, 2, 3, 4])) for _ in range(35)
        }
        by_key = {
            (pick(ids), pick(numeric_key_platforms), pick(KEYS), pick([*KEYS[:2], ""]))
            for _ in range(30)
        }
        by_key |= {
            (
                pick(ids),
                pick(["fefivemin", "manual"]),
                pick(NAMES[:1] + NAMES[4:]),
                pick(MANUFACTURERS),
            )
            for _ in range(14)
        }
        price_keys = {
            (self._day(), pick([*range(1, 10), 99]), pick(ids)) for _ in range(900)
        }
        stock_keys = {
            (self._day(), pick([1, 2, 3]), pick([1, 2]), pick(KEYS), pick(KEYS[:2]))
            for _ in range(250)
        }
        offers = [
            {
                "run_at": MORNING + timedelta(hours=9 * self.random.randrange(4)),
                "code": self._mostly([self._code()], [None], 0.95),
                "price": self._amount(),
                "mask": self._mostly(
                    ["<iacsv>", "<unico>"], ["<iacsv> ", "other", None]
                ),
                "id1": self._mostly(SELLERS[:2], [*SELLERS, None], 0.7),
                "id2": self._mostly(["1", "3"], ["6", "", None]),
                "extcode": pick(
                    [*COMPETITOR_CODES, None, f"N{self.random.randrange(400)}"]
                ),
                "dateprice": self._day(),
                "lvl": pick([0, 1, 1, 2, 2, 3]),
                "product_id": pick([*KEYS, "", None, str(self.random.randrange(400))]),
                "producer_id": self._mostly(KEYS[:2], ["", None]),
                "qnt": self._mostly([self.random.randint(-9, 30)], [None, 2**31 - 1]),
            }
            for _ in range(2500)
        ]
        timestamps = [None, MORNING - timedelta(9), MORNING + timedelta(99)]
        return {
            "competitor_links": [(*key, pick(timestamps)) for key in sorted(by_code)],
            "platform_links": [(*key, pick(timestamps)) for key in sorted(by_key)],
            "stored_prices": [(*key, self._amount()) for key in sorted(price_keys)],
            "stored_stocks": [
                (*key, pick([None, 0, -7, 3, 10, 2**31 - 1]))
                for key in sorted(stock_keys)
            ],
            "offers": offers + offers[:100],
        }

    def _inbox(self) -> dict[str, list]:
        names = [f"<{layout}>" for layout in reading.LAYOUTS for _ in range(7)]
        names += [
            "TSK_Альфа",
            "tsk_альфа юг",
            "TSK_Bata",
            "TSK_Альфа.zip",
            "TSK_nobody",
        ] * 2
        names += ["<eprica>.zip", "<EPRICA>.ZIP", "old", "void", ".hidden", "a.b.c"]
        inbox, cells = [], []
        for file_id, name in enumerate(names):
            layout, allow_corruption = name.strip("<>"), file_id % 7 >= 4
            if layout == "iacsv":
                content = self._header_csv()
            elif layout in reading.TEXT_LAYOUTS:
                content = self._lines(layout)
            elif layout in reading.DBF_LAYOUTS:
                content = self._dbf(layout, allow_corruption)
            else:
                workbook = {
                    sheet: self._grid(layout) for sheet in self.random.sample(SHEETS, 2)
                }
                datemode = self.pick([0, 0, 1])
                is_extracted = file_id % 3 > 0
                content = self.pick([files.xls, files.xlsx])(workbook, datemode)
                if is_extracted:
                    cells += files.expected_sheet_cells(file_id, workbook, datemode)
                    content = self.pick([None, None, content])
            if content and allow_corruption and self.random.random() < 0.4:
                content = self.pick(
                    [None, b"", content[: len(content) // 2], b"\x98" + content]
                )
            folder = None
            if (layout == "mapteka") != (
                allow_corruption and self.random.random() < 0.15
            ):
                folder = name
                name = self.pick(["a.csv", "b.csv", "B.CSV"])
            arrived_at = datetime(2024, 3, 14, 23, tzinfo=UTC) + timedelta(
                minutes=7 * file_id
            )
            inbox.append(
                (
                    file_id,
                    self.pick(["north", "south"]),
                    folder,
                    name,
                    arrived_at,
                    content,
                )
            )
        return {"inbox_files": inbox, "sheet_cells": cells}

    def _header_csv(self) -> bytes:
        generators = {
            "GCCODE": self._code,
            "AXCODE": self._code,
            "SELLER_CODE": lambda: self.pick(COMPETITOR_CODES),
            "SUPCODE": lambda: self.pick(['a"b', '"', "x;y", "two\r\nlines", "A1"]),
            "PRICE": self._number_text,
            "STOCK": lambda: self._mostly(
                ["2", "2.5", "40", "-70"], [*EDGE_CASE_NUMBERS, "3e9"]
            ),
            "SUP_ID": lambda: self.pick(SELLERS[:6]),
            "PRICE_ID": lambda: self.pick(["1", "3", ""]),
            "DATE": lambda: self._mostly(
                ["2024-03-15 09:00", "2024-3-5"], ["2024-3-5 9:00", ""]
            ),
            "LEVEL": lambda: self._mostly(
                ["1", "2", " +3"], ["0", "", "1.0", "9999999999"]
            ),
            "PRODUCT_ID": lambda: self.pick([*KEYS, "", " "]),
            "PRODUCER_ID": lambda: self.pick([*KEYS[:2], ""]),
        }
        header = self.random.sample(list(generators), 11) + [
            self.pick(list(generators))
        ]
        buffer = io.StringIO()
        csv_options = {
            "quoting": self.pick([0, 1]),
            "lineterminator": self.pick(["\n", "\r\n"]),
        }
        writer = csv.writer(buffer, delimiter=";", **csv_options)
        writer.writerow(header)
        for _ in range(80):
            values = [generators[name]() for name in header] + ["extra"]
            writer.writerow(values[: self._mostly([12], [0, 1, 6, 13], 0.9)])
        return buffer.getvalue().encode("cp1251", "replace")

    def _lines(self, layout: str) -> bytes:
        lines = []
        for _ in range(30):
            fields = [
                self.pick(COMPETITOR_CODES),
                *(self._number_text() for _ in range(5)),
            ]
            fields += [
                self.pick(_DAY_FIRST_DATES) + self.pick(_TIMES),
                self.pick(SELLERS),
                '"',
            ]
            if layout == "april_krdcsv":
                fields[1] = self._code()
            line = ";".join(fields[: self._mostly([8, 9], [0, 1, 2, 5, 6, 7])])
            lines.append(line + self.pick(["\n", "\r\n", "\r"]))
        return "".join(lines).encode(reading.TEXT_LAYOUTS[layout][0], "replace")

    def _dbf(self, layout: str, allow_corruption: bool) -> bytes:
        pick = self.pick
        records = [
            {
                "deleted": self.random.random() < 0.1,
                "PRICE0": self._mostly(
                    ["12.50", "  99.995", "100"], ["", "0", "-1", "x"]
                ),
                "ID_NAME": pick([*KEYS, ""]),
                "ID_MAK": pick(["1", "  2", ""]),
                "ID_P": pick([11, 11, 12, 13, 14, 900, ""]),
                "KOD": pick(COMPETITOR_CODES[:4] + CODES[:3]),
                "ZAKAZ_MIN": pick([1, 5, 10, "", "***"]),
                "CNOTE": self._mostly(
                    [""], ["УЦЕНКА 5%", "срок", " срок", "без возврата"], 0.6
                ),
                "PRICERUB": self._mostly(["45.00", "101.5"], ["", "1,5"]),
                "NAME": pick(SELLERS),
                "CODE_OWN": pick(["", "\0", self._code()]),
                "CODEPOST": pick(COMPETITOR_CODES),
                "PRICEDATA": self._mostly(
                    ["20240315", "20240229"], ["", "20240230", "2024315"]
                ),
            }
            for _ in range(60)
        ]
        names = [*reading.DBF_LAYOUTS[layout].values(), "SPARE"]
        names = self.random.sample(
            names, len(names) - (allow_corruption and self.random.random() < 0.3)
        )
        widths = {name: self.random.randint(12, 20) for name in names}
        codepage_id, charset = pick(
            [(0x26, "cp866"), (0x65, "cp866"), (0xC9, "cp1251")]
        )
        return files.dbf(
            widths,
            records,
            pick([codepage_id, 0]) if allow_corruption else codepage_id,
            charset,
        )

    def _grid(self, layout: str) -> files.Grid:
        pick = self.pick

        def gen_price():
            return self._mostly(AMOUNTS, [*EDGE_CASE_NUMBERS, "100", DateSerial(100)])

        def gen_code():
            return self._mostly([self._code()], [3.0, 1000004.0, 5.5])

        def gen_seller():
            return self._mostly(
                [*SELLERS[:2], OWN_NAME], [*SELLERS, f"{OWN_NAME} "], 0.7
            )

        def gen_date_serial():
            return self._mostly(
                [DateSerial(45366.7), 45365.0], ["45366", -1.0, 59.0, 60.0, 3e6, ""]
            )

        def gen_key():
            return self._mostly([1.0, 2.0, "2", 3.9], ["", "x", 1e19, " 4 "], 0.9)

        def gen_competitor_code():
            return pick([*COMPETITOR_CODES, 77.0])

        generators = {
            "iaprotek": {0: gen_code},
            "katrenvrn": {0: gen_code, 3: gen_seller},
            "april_krd": {1: gen_code, 6: gen_date_serial, 7: gen_seller},
            "april": {4: gen_seller, 5: lambda: pick([*BARCODES, 4600001.0])},
            "yugfarm": {6: gen_competitor_code},
            "manuscript": {0: gen_competitor_code},
            "medlineklg": {
                4: gen_seller,
                18: lambda: pick(BARCODES),
                37: gen_key,
                38: gen_key,
            }
            | {28: lambda: pick([gen_code(), gen_competitor_code()])},
            "iafivemin": {0: gen_code},
            "iametr": {0: gen_code, 11: gen_price, 12: gen_price, 13: gen_price},
            "pharmmarket": {2: gen_code},
            "top1000": {
                14: lambda: pick([gen_code(), f"{self._code()};{self._code()};"])
            },
            "farmnet": {0: gen_key, 1: gen_code},
            "fefivemin": {
                0: lambda: pick(NAMES),
                2: lambda: pick(MANUFACTURERS),
                4: gen_seller,
            }
            | {1: lambda: pick([gen_code(), f"{self._code()}, {self._code()}"])},
        }.get(layout, {0: gen_code, 1: gen_competitor_code})
        generators = dict.fromkeys(range(8), gen_price) | generators
        grid = {
            (row, column): gen()
            for row in range(18)
            for column, gen in generators.items()
        }
        grid[25, 9] = "a footer"
        for column in range(14):
            day = self._mostly(_DAY_FIRST_DATES[:3], _DAY_FIRST_DATES)
            time = self._mostly(_TIMES[:3], _TIMES)
            grid |= {
                "iafivemin": {(0, 0): f"Отчет создан {day}{time}"},
                "iametr": {(0, column): gen_seller(), (1, column): day + time},
                "pharmmarket": {(3, column): gen_seller(), (4, column): day},
                "top1000": {(3, 2): gen_date_serial()},
                "farmnet": {(0, column): gen_seller()},
                "fefivemin": {
                    (0, 0): f"Обзор от {day}{time}",
                    (3, 0): self._mostly(["Регион: Альфа :x", "Регион:"], ["Регион"]),
                    (4, column): pick(["Мин цена", "Мин цена, руб", "мин цена", ""]),
                },
            }.get(layout, {})
        return grid
