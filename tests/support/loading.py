"""Brute-force reference loader: the expected offers, learned links and rejects of each layout."""

import re
from collections import defaultdict
from decimal import ROUND_HALF_UP
from types import SimpleNamespace

from pricetide.schemas import OFFER_SCHEMA, TABLE_SCHEMAS
from pricetide.sources import xls, xlsx
from tests.support import reading, values
from tests.support.tables import read_rows

OWN_ID, OWN_NAME = 900, "Наш склад"


def index(records, key) -> dict:
    grouped = defaultdict(list)
    for record in records:
        grouped[key(record)].append(record)
    return grouped


def is_good(product) -> bool:
    return (product.prod_class, product.prod_type) == (14745601, 14745601)


class InputDataset:
    """All input tables as lists of rows, plus the routed files and their sheet cells."""

    def __init__(self, folder: str):
        for name in TABLE_SCHEMAS:
            setattr(
                self, name, [SimpleNamespace(**row) for row in read_rows(folder, name)]
            )
        self.files = [
            SimpleNamespace(
                **vars(file) | reading.route(file, self.feed_formats, self.competitors)
            )
            for file in self.inbox_files
        ]
        self.product = {product.id: product for product in self.products}
        self.coded = index(
            (p for p in self.products if p.code is not None), lambda p: p.code
        )
        self.rival = {row.kodpost: row.idrival for row in self.price_lists}

    def catalog(
        self, mask: str, layout: str | None = None, id1: str | None = None
    ) -> list:
        return [
            row
            for row in self.feed_formats
            if row.mask == mask
            and id1 in (None, row.id1)
            and layout
            in (
                None,
                (row.layout or "").lower(),
            )
        ]

    def decoded_cells(self, *decoders) -> list:
        cells = []
        for file in self.files:
            for decoder in decoders or (xls, xlsx):
                if (file.content or b"").startswith(decoder.SIGNATURE):
                    try:
                        decoded = [
                            (file.file_id, *cell)
                            for cell in decoder.read_cells(file.content)
                        ]
                    except Exception:
                        continue
                    cells += [
                        SimpleNamespace(**dict(zip(TABLE_SCHEMAS["sheet_cells"], c)))
                        for c in decoded
                    ]
        return cells

    def all_cells(self) -> list:
        extracted_ids = {cell.file_id for cell in self.sheet_cells}
        return self.sheet_cells + [
            c for c in self.decoded_cells() if c.file_id not in extracted_ids
        ]


class LoadResult:
    """Expected `offers`, `rejects` and learned links from loading the given layouts.

    Include "mapping" in `layouts` to load mapping files.
    """

    def __init__(
        self, dataset, layouts, cells=None, site=None, threshold=200, learn=True
    ):
        self.world, self.threshold = dataset, threshold
        self.sheets = defaultdict(lambda: defaultdict(reading.Sheet))
        for cell in dataset.sheet_cells if cells is None else cells:
            self.sheets[cell.file_id][cell.sheet].rows[cell.row_no][cell.col_no] = cell
        self.rejects = {}
        self.competitor_lessons = set()
        self.platform_lessons = set()
        self.refreshed, self.listings = set(), []
        for file in dataset.files:
            if site not in (None, file.site):
                continue
            if (
                file.status == "mapping"
                and file.folder is None
                and "mapping" in layouts
            ):
                self._read_mapping(file)
            elif file.status == "feed" and file.layout in layouts:
                self.listings.append((file, list(self._read(file))))
        by_code = {
            (row.id, row.extcode, row.idrival) for row in dataset.competitor_links
        }
        by_key = {
            (r.id, r.platform, r.ext_prodid, r.ext_mfid) for r in dataset.platform_links
        }
        if learn:
            by_code = by_code | self.competitor_lessons
            by_key = by_key | self.platform_lessons
        self._by_code = index(by_code, lambda link: link[1:])
        self._by_key = index(by_key, lambda link: link[2])
        self.offers = [
            dict.fromkeys(OFFER_SCHEMA)
            | {
                "file_id": file.file_id,
                "layout": file.layout,
                "mask": file.mask,
                "lvl": 1,
            }
            | {"dateprice": file.arrived_at.date()}
            | resolved
            for file, listings in self.listings
            for resolved in self._resolve(file, listings)
        ]

    def _read(self, file):
        if file.layout in reading.ROW_LAYOUTS:
            listings = list(self._read_rows(file))
            return (
                self._screen_market(file, listings)
                if file.layout == "medlineklg"
                else listings
            )
        if file.layout in reading.MATRIX_LAYOUTS:
            return self._read_matrix(file)
        if file.layout == "iacsv":
            records, parse = reading.header_records(file), self._read_csv
        elif file.layout in reading.TEXT_LAYOUTS:
            records, parse = reading.text_lines(file), self._read_line
        else:
            records, parse = reading.dbf_records(file), self._read_dbf
        self._check(file, None, 0, file_=records)
        return [listing for record in records or () if (listing := parse(file, record))]

    def _check(self, file, sheet, row, **needed) -> bool:
        """Validate required values; the name of the first None becomes the row's reject reason."""
        for reason, value in needed.items():
            if value is None:
                self.rejects.setdefault(
                    (file.file_id, sheet, row, file.layout), reason.rstrip("_")
                )
                return False
        return True

    def _teach(self, code, *key, refresh=False):
        links = {(product.id, *key) for product in self.world.coded.get(code, ())}
        self.platform_lessons |= links
        self.refreshed |= links if refresh else set()

    def _read_mapping(self, file):
        sheet = self.sheets[file.file_id].get("втяжка", reading.Sheet())
        for row in (row for row in sheet.rows if row >= 1):
            products = self.world.coded.get(values.normal_code(sheet.text(row, 0)), ())
            extcode = sheet.text(row, 1).partition(".")[0]
            links = {
                (product.id, extcode, file.idrival)
                for product in products
                if is_good(product)
            }
            self.competitor_lessons |= links
            self.refreshed |= links

    def _read_csv(self, file, record):
        price_text = record["price_text"]
        stock_text = record["stock_text"]
        day = values.day((record["date_text"] or "")[:10], values.YEAR_FIRST)
        level = values.level(record["level_text"])
        complete = None if None in (price_text, stock_text) else True
        if not self._check(
            file, None, record["record_no"], short=complete, date=day, level=level
        ):
            return None
        stock = values.number(stock_text) or values.number("0")
        price = values.price(price_text, comma=True)
        quantity = values.to_int32(stock.to_integral_value(ROUND_HALF_UP))
        stock_value = float(values.number(price_text, comma=True) or 0) * float(stock)
        required = (record["code"], record["id1"], record["id2"], price, quantity)
        if None in required or not stock_value > self.threshold:
            return None
        if record["product_id"] and record["producer_id"] is not None:
            key = (record["product_id"], record["producer_id"])
            self._teach(record["code"], "iacsv", *key, refresh=True)
        return record | {
            "price": price,
            "qnt": quantity,
            "dateprice": day,
            "lvl": level,
        }

    def _read_line(self, file, line):
        fields, line_no = line["fields"], line["line_no"]
        min_fields, price_index = {
            "eprica": (2, 1),
            "mapteka": (6, 5),
            "april_krdcsv": (8, 2),
        }[file.layout]
        if not self._check(
            file, None, line_no, short=len(fields) >= min_fields or None
        ):
            return None
        listing = {
            "line_no": line_no,
            "price": values.price(fields[price_index], comma=True),
        }
        if not self._check(file, None, line_no, price=listing["price"]):
            return None
        if file.layout == "april_krdcsv":
            day = values.day(fields[6][:10], values.DAY_FIRST)
            listing |= {"code": fields[1], "id1": fields[7], "dateprice": day}
            return self._check(file, None, line_no, date=day) and listing
        seller = file.file_name if file.layout == "mapteka" else None
        return listing | {"theirs": fields[0], "id1": seller}

    def _read_dbf(self, file, record):
        if file.layout == "unico":
            day = record["pricedata"]
            fields = {
                "id1": record["seller"],
                "extcode": record["codepost"],
                "dateprice": day,
            }
            return (
                self._check(file, None, record["record_no"], date=day)
                and record | fields
            )
        is_known_seller = record["id_p"] == OWN_ID or any(
            (row.layout or "").lower() == "sklit_client"
            and (row.id1 or "").strip(" ") == str(record["id_p"])
            for row in self.world.feed_formats
        )
        if not is_known_seller or record["cnote"].lower().startswith(
            ("уценка", "срок", "возврат")
        ):
            return None
        key = (record["id_name"], record["id_mak"])
        if record["id_p"] == OWN_ID and None not in key:
            self._teach(record["kod"], "sklit_client", *map(str, key), refresh=True)
        return record

    def _read_rows(self, file):
        first_row, price_column = reading.ROW_LAYOUTS[file.layout]
        for name, sheet in self.sheets[file.file_id].items():
            for row in (row for row in sheet.rows if row >= first_row):
                c = [sheet.text(row, column) for column in range(39)]
                key = (values.integer_key(c[37]), values.integer_key(c[38]))
                listing = {
                    "sheet": name,
                    "row_no": row,
                    "price": values.price(c[price_column]),
                } | {
                    "iaprotek": {"code": c[0], "id1": name},
                    "katrenvrn": {"code": c[0], "id1": c[3]},
                    "april_krd": {
                        "code": c[1],
                        "id1": c[7],
                        "dateprice": sheet.serial_day(row, 6),
                    },
                    "april": {"barcode": c[5].strip(), "id1": c[4].strip()},
                    "yugfarm": {"theirs": c[6]},
                    "manuscript": {
                        "theirs": values.remove_substrings(c[0], ".0", ":1", ":0")
                    },
                    "medlineklg": {
                        "id1": c[4],
                        "barcode": c[18],
                        "theirs": c[28],
                        "key": key,
                    },
                }[
                    file.layout
                ]
                required = {
                    "price": listing["price"],
                    "date": listing.get("dateprice", True),
                }
                is_key_complete = None not in listing.get("key", ()) or None
                if self._check(file, name, row, **required, key=is_key_complete):
                    yield listing

    def _screen_market(self, file, listings):
        dataset = self.world
        allowed_sellers = {OWN_NAME} | {
            row.id1 for row in dataset.catalog(file.mask, "medlineklg")
        }
        listings = [
            listing for listing in listings if listing["id1"].strip() in allowed_sellers
        ]
        for own_listing in (
            listing for listing in listings if listing["id1"] == OWN_NAME
        ):
            for candidate in listings:
                same_barcode = candidate["barcode"] == own_listing[
                    "barcode"
                ] and candidate["barcode"].strip(" ")
                if candidate["key"] != own_listing["key"] and not same_barcode:
                    continue
                for row in dataset.catalog(file.mask, id1=candidate["id1"]):
                    self._teach(
                        own_listing["theirs"], "medlineklg", *own_listing["key"]
                    )
                    self.competitor_lessons |= {
                        (product.id, candidate["theirs"], dataset.rival[row.kodpost])
                        for product in dataset.coded.get(own_listing["theirs"], ())
                        if dataset.rival.get(row.kodpost) is not None
                    }
        return listings

    def _read_matrix(self, file):
        formats = self.world.catalog(file.mask, file.layout)
        ids = [
            (row.id2 if file.layout == "iafivemin" else row.id1) or ""
            for row in formats
        ]
        column_numbers = [
            int(text) for text in ids if re.fullmatch(" *[0-9]{1,9} *", text)
        ]
        price_columns = (
            range(min(column_numbers) - 1, max(column_numbers))
            if column_numbers
            else ()
        )
        for name, sheet in self.sheets[file.file_id].items():
            for row, cells in sheet.rows.items():
                for column in cells:
                    if row >= reading.MATRIX_LAYOUTS[file.layout] and sheet.is_number(
                        row, column
                    ):
                        position = {"sheet": name, "row_no": row, "col_no": column}
                        price = {"price": values.price(sheet.text(row, column))}
                        for fields in self._read_price(
                            file, name, sheet, row, column, price_columns
                        ):
                            if self._check(
                                file, name, row, date=fields.get("dateprice", True)
                            ):
                                yield position | price | fields

    def _read_price(self, file, sheet_name, sheet, row, column, price_columns):
        text = sheet.text
        normalize_code = values.normal_code
        if file.layout == "iafivemin" and column in price_columns:
            day = values.day(
                text(0, 0).partition("создан")[2][1:], values.DAY_FIRST_WITH_TIME
            )
            yield {
                "code": normalize_code(text(row, 0)),
                "id1": sheet_name,
                "id2": str(column + 1),
                "dateprice": day,
            }
        elif file.layout == "iametr" and column >= 11 and column % 2:
            day = values.day(text(1, column), values.DAY_FIRST_WITH_TIME)
            ids = {"id1": text(0, column), "id2": sheet_name}
            if sheet.cell(row, 0).kind == "text":
                yield {"code": normalize_code(text(row, 0)), "dateprice": day} | ids
        elif file.layout == "pharmmarket" and column >= 6 and sheet.cell(row, 2).kind:
            day = values.day(text(4, column), values.DAY_FIRST)
            yield {
                "code": normalize_code(text(row, 2)),
                "id1": text(3, column),
                "dateprice": day,
            }
        elif (
            file.layout == "top1000"
            and column in price_columns
            and sheet.cell(row, 14).kind
        ):
            day = sheet.serial_day(3, 2)
            for code in text(row, 14).split(";"):
                yield {
                    "code": normalize_code(code),
                    "id1": str(column + 1),
                    "dateprice": day,
                }
        elif file.layout == "farmnet" and column >= 4:
            if key := values.integer_key(text(row, 0)):
                self._teach(normalize_code(text(row, 1)), "farmnet", key, "")
            if values.number(text(row, column)) > 0 and self._check(
                file, sheet_name, row, key=key
            ):
                yield {"key": (key, None), "id1": text(0, column)}
        elif file.layout == "fefivemin" and "Мин цена" in text(4, column):
            day = values.day("".join(text(0, 0).split(" ")[2:3]), values.DAY_FIRST)
            region = text(3, 0).split(":")[1:2] or None
            if not self._check(file, sheet_name, row, date=day, banner=region):
                return
            key = (text(row, 0).strip(), text(row, 2).strip())
            codes = [code.strip() for code in text(row, 1).split(",")]
            if sheet.is_number(row, 1):
                codes = [values.integer_key(text(row, 1)).rjust(6, "0")[-6:]]
            ids = {"id1": region[0].strip(), "id2": text(row, column + 1).strip()}
            for code in codes:
                self._teach(code or None, "fefivemin", *key)
                yield {"key": key, "dateprice": day} | ids

    def _via_code(self, catalog_row, extcode, keep_orphans=False) -> list:
        products_by_id = self.world.product
        links = self._by_code.get(
            (extcode, self.world.rival.get(catalog_row.kodpost)), ()
        )
        products = [products_by_id.get(link[0]) for link in links]
        return [
            product and product.code for product in products if product or keep_orphans
        ]

    def _via_key(self, platform, product_key, manufacturer) -> list:
        return [
            self.world.product[product_id].code
            for product_id, link_platform, _, link_manufacturer in self._by_key.get(
                product_key, ()
            )
            if platform in (None, link_platform)
            and manufacturer
            in (
                None,
                link_manufacturer,
            )
            and product_id in self.world.product
        ]

    def _resolve(self, file, listings):
        if file.layout == "sklit_client":
            return self._resolve_lots(file, listings)
        if file.layout == "medlineklg":
            distinct_offers = {
                (code, listing["price"], listing["id1"])
                for listing in listings
                for row in self.world.catalog(file.mask, id1=listing["id1"])
                if row.kodpost in self.world.rival
                for code in self._via_code(row, listing["theirs"])
                + self._via_key("medlineklg", *listing["key"])
            }
            return [dict(zip(("code", "price", "id1"), row)) for row in distinct_offers]
        return [
            listing | match
            for listing in listings
            for match in self._resolve_one(file, listing)
        ]

    def _resolve_one(self, file, listing):
        dataset = self.world
        if file.layout == "manuscript":
            for row in dataset.catalog(file.mask, "manuscript"):
                for code in self._via_code(row, listing["theirs"]):
                    yield {"code": code, "id1": row.id1}
        elif "theirs" in listing:
            for row in dataset.catalog(file.mask, id1=listing.get("id1")):
                yield from (
                    {"code": code} for code in self._via_code(row, listing["theirs"])
                )
        elif "key" in listing:
            platform = "farmnet" if file.layout == "farmnet" else None
            yield from (
                {"code": code} for code in self._via_key(platform, *listing["key"])
            )
        elif "barcode" in listing:
            for entry in dataset.coded.get(listing["barcode"], ()):
                is_barcode = (entry.prod_class, entry.prod_type) == (14745603, 14745604)
                if is_barcode and entry.pid in dataset.product:
                    yield {"code": dataset.product[entry.pid].code}
        elif file.layout == "unico":
            for row in dataset.catalog(file.mask, id1=listing["id1"]) or [None]:
                linked_codes = row and self._via_code(
                    row, listing["extcode"], keep_orphans=True
                )
                codes = (
                    [listing["code_own"]]
                    if listing["code_own"]
                    else linked_codes or [None]
                )
                yield from ({"code": code} for code in codes)
        else:
            yield {}

    def _resolve_lots(self, file, listings):
        lots_by_offer = defaultdict(list)
        for lot in listings:
            if lot["id_p"] == OWN_ID or not (lot["price"] or 0) > 0:
                continue
            codes = self._via_key(
                "sklit_client", str(lot["id_name"]), str(lot["id_mak"])
            )
            for row in self.world.catalog(file.mask, id1=str(lot["id_p"])):
                codes += self._via_code(row, lot["kod"])
            for code in codes:
                lots_by_offer[str(lot["id_p"]), code, lot["kod"]].append(lot)
        return [
            {
                "id1": seller,
                "code": code,
                "extcode": extcode,
                "price": easiest(lots)["price"],
            }
            for (seller, code, extcode), lots in lots_by_offer.items()
        ]


def easiest(lots: list[dict]) -> dict:
    return min(
        lots, key=lambda lot: [(lot[k] is None, lot[k]) for k in ("zakaz_min", "price")]
    )
