"""Brute-force reference for routing and parsing inbox files, one file and one row at a time."""

import csv
import io
import re
import struct
from collections import defaultdict
from fnmatch import fnmatchcase
from types import SimpleNamespace

from tests.support import values

TEXT_LAYOUTS = {
    "eprica": ("cp1251", 0),
    "mapteka": ("cp1251", 2),
    "april_krdcsv": ("utf-8", 2),
}

# First data row of each workbook layout, plus the price column for layouts with a single one.
ROW_LAYOUTS = {
    "iaprotek": (6, 7),
    "katrenvrn": (1, 2),
    "april_krd": (1, 2),
    "april": (1, 2),
    "yugfarm": (4, 3),
    "manuscript": (0, 3),
    "medlineklg": (1, 1),
}
MATRIX_LAYOUTS = {
    "iafivemin": 7,
    "iametr": 3,
    "pharmmarket": 6,
    "top1000": 7,
    "farmnet": 1,
    "fefivemin": 5,
}
DBF_LAYOUTS = {
    "sklit_client": {"price": "PRICE0"}
    | {
        name: name.upper()
        for name in ("id_name", "id_mak", "id_p", "kod", "zakaz_min", "cnote")
    },
    "unico": {"price": "PRICERUB", "seller": "NAME"}
    | {name: name.upper() for name in ("code_own", "codepost", "pricedata")},
}
LAYOUTS = ["iacsv", *TEXT_LAYOUTS, *DBF_LAYOUTS, *ROW_LAYOUTS, *MATRIX_LAYOUTS]


def route(file, feed_formats, competitors) -> dict:
    entry_name = file.file_name if file.folder is None else file.folder
    defaults = {"file_id": file.file_id, "idrival": None, "mask": None, "layout": None}

    def matches(pattern: str) -> bool:
        return fnmatchcase(entry_name.lower(), pattern.lower())

    competitor_matches = [
        (-len(competitor.namerival), competitor.idrival)
        for competitor in competitors
        if competitor.namerival is not None and matches(f"TSK_{competitor.namerival}*")
    ]
    mask_matches = [
        (-len(row.mask), row.mask, row.layout.lower())
        for row in feed_formats
        if None not in (row.mask, row.layout)
        and matches(row.mask if "*" in row.mask else f"*{row.mask}*")
    ]
    if competitor_matches:
        return defaults | {"status": "mapping", "idrival": min(competitor_matches)[1]}
    if ".zip" in entry_name or not mask_matches:
        return defaults | {"status": "zip" if ".zip" in entry_name else "unmatched"}
    _, mask, layout = min(mask_matches)
    usable = layout in LAYOUTS and (layout == "mapteka") == (file.folder is not None)
    return defaults | {
        "status": "feed" if usable else "unusable",
        "mask": mask,
        "layout": layout,
    }


def header_records(file) -> list[dict] | None:
    """Parse a CSV file with a header row, or return None if it is unreadable."""
    if (text := _decode(file.content, "cp1251")) is None:
        return None
    records = [
        row for row in csv.reader(io.StringIO(text, newline=""), delimiter=";") if row
    ]
    result = []
    for record_no, record in enumerate(records[1:], 1):
        fields = dict(zip(records[0], record + [None] * len(records[0])))
        result.append(
            {
                "file_id": file.file_id,
                "record_no": record_no,
                "code": fields.get("GCCODE", fields.get("AXCODE")),
                "extcode": fields.get("SELLER_CODE", fields.get("SUPCODE")),
                "price_text": fields.get("PRICE"),
                "stock_text": fields.get("STOCK"),
                "id1": fields.get("SUP_ID"),
                "id2": fields.get("PRICE_ID"),
                "date_text": fields.get("DATE", file.arrived_at.date().isoformat()),
                "level_text": fields.get("LEVEL", "1"),
                "product_id": fields.get("PRODUCT_ID"),
                "producer_id": fields.get("PRODUCER_ID"),
            }
        )
    return result


def text_lines(file) -> list[dict] | None:
    """Parse the lines of an unquoted, delimited text file, or return None if it is unreadable."""
    charset, header_lines = TEXT_LAYOUTS[file.layout]
    if (text := _decode(file.content, charset)) is None:
        return None
    return [
        {
            "file_id": file.file_id,
            "line_no": line_no,
            "layout": file.layout,
            "fields": line.split(";"),
        }
        for line_no, line in enumerate(re.split("\r\n|\n|\r", text), 1)
        if line and line_no > header_lines
    ]


def dbf_records(file) -> list[dict] | None:
    """Parse the records of a DBF file, or return None if it is unreadable."""
    data = file.content or b""
    required_fields = DBF_LAYOUTS[file.layout]
    if len(data) < 32:
        return None
    record_count, header_size, record_size = struct.unpack_from("<IHH", data, 4)
    declared_charset = {0xC9: "cp1251", 0x26: "cp866", 0x65: "cp866"}.get(
        data[29], "ascii"
    )
    charset = "cp866" if file.layout == "unico" else declared_charset
    if len(data) < header_size + record_count * record_size:
        return None
    field_slices, offset = {}, 1
    for pos in range(32, header_size - 31, 32):
        if data[pos] == 0x0D:
            break
        field_slices[data[pos : pos + 11].split(b"\0")[0]] = slice(
            offset, offset + data[pos + 16]
        )
        offset += data[pos + 16]
    if any(name.encode() not in field_slices for name in required_fields.values()):
        return None
    null_row = dict.fromkeys(
        column for columns in DBF_LAYOUTS.values() for column in columns
    )
    result = []
    for index in range(record_count):
        record = data[header_size + index * record_size :][:record_size]
        if record.startswith(b"*"):
            continue
        row = null_row | {
            "file_id": file.file_id,
            "record_no": index + 1,
            "layout": file.layout,
        }
        for column, name in required_fields.items():
            raw = record[field_slices[name.encode()]].rstrip(b" \0")
            if column == "price":
                row[column] = values.price(raw.decode("latin-1"))
            elif column == "pricedata":
                row[column] = values.day(raw.decode("latin-1"), values.EIGHT_DIGITS)
            elif column.startswith("id_") or column == "zakaz_min":
                row[column] = values.to_int32(values.integer_key(raw.decode("latin-1")))
            elif (text := _decode(raw, charset)) is not None:
                row[column] = text
            else:
                return None
        result.append(row)
    return result


class Sheet:
    """The cells of one sheet, indexed by row and column."""

    def __init__(self):
        self.rows = defaultdict(dict)

    def cell(self, row: int, column: int):
        empty_cell = SimpleNamespace(kind=None, cell_text="")
        return self.rows.get(row, {}).get(column, empty_cell)

    def text(self, row: int, column: int) -> str:
        return self.cell(row, column).cell_text

    def is_number(self, row: int, column: int) -> bool:
        cell = self.cell(row, column)
        return cell.kind == "number" and values.price(cell.cell_text) is not None

    def serial_day(self, row: int, column: int):
        cell = self.cell(row, column)
        is_serial = cell.kind in ("number", "date")
        return values.serial_day(cell.cell_number, cell.datemode) if is_serial else None


def _decode(content: bytes | None, charset: str) -> str | None:
    try:
        return None if content is None else content.decode(charset)
    except UnicodeDecodeError:
        return None
