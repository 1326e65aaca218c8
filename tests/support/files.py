"""DBF, XLSX and XLS writers for round-trip tests of the decoders."""

import io
import struct
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZIP_DEFLATED, ZipFile

# A Grid maps (row, column) to a cell value; a Workbook maps sheet names to grids.
Grid = dict[tuple[int, int], str | float]
Workbook = dict[str, Grid]

SPREADSHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_FREE = 0xFFFFFFFF
_END = 0xFFFFFFFE
_TABLE = 0xFFFFFFFD


class DateSerial(float):
    """A numeric cell value formatted as a date."""


def expected_sheet_cells(
    file_id: int, book: Workbook, datemode: int = 0
) -> list[tuple]:
    """Return the expected `sheet_cells` rows for a workbook."""
    cells = []
    for sheet, grid in book.items():
        for position, value in grid.items():
            if isinstance(value, str):
                value_fields = ("text", value, None)
            else:
                cell_type = "date" if isinstance(value, DateSerial) else "number"
                value_fields = (cell_type, repr(float(value)), float(value))
            cells += [(file_id, sheet, *position, *value_fields, datemode)] * (
                value != ""
            )
    return cells


def dbf(
    widths: dict[str, int],
    records: list[dict],
    language_driver_id: int = 0x26,
    encoding="cp866",
) -> bytes:
    """Build a dBase III file. Records with a truthy "deleted" value are flagged as deleted."""
    descriptors = b"".join(
        struct.pack("<11sc4xB15x", name.encode(), b"C", width)
        for name, width in widths.items()
    )
    sizes = (len(records), 33 + len(descriptors), 1 + sum(widths.values()))
    body = b"".join(
        (b"*" if record.get("deleted") else b" ")
        + b"".join(
            str(record.get(name, "")).encode(encoding).ljust(width)[:width]
            for name, width in widths.items()
        )
        for record in records
    )
    return (
        struct.pack("<B3xIHH17xB2x", 3, *sizes, language_driver_id)
        + descriptors
        + b"\r"
        + body
        + b"\x1a"
    )


def build_xlsx_package(
    sheets: dict[str, str], strings: str = "", styles: str = "", options: str = ""
) -> bytes:
    """Build an XLSX file from complete worksheet XML and the inner XML of the other parts."""

    def build_relationships_xml(targets: list[tuple[str, str]]) -> str:
        elements = (
            f'<Relationship Id="r{n}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in enumerate(targets)
        )
        return f"<Relationships>{''.join(elements)}</Relationships>"

    paths = [f"worksheets/part{len(sheets) - n}.xml" for n in range(len(sheets))]
    sheet_elements = "".join(
        f'<sheet name={quoteattr(name)} r:id="r{n}"/>' for n, name in enumerate(sheets)
    )
    shared_parts = [("sharedStrings", "/xl/strings.xml"), ("styles", "styles.xml")]
    parts = {
        "_rels/.rels": build_relationships_xml([("officeDocument", "xl/workbook.xml")]),
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            [("worksheet", p) for p in paths] + shared_parts
        ),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}">{options}'
        f"<sheets>{sheet_elements}</sheets></workbook>",
        "xl/strings.xml": f'<sst xmlns="{SPREADSHEET_NAMESPACE}">{strings}</sst>',
        "xl/styles.xml": f'<styleSheet xmlns="{SPREADSHEET_NAMESPACE}">{styles}</styleSheet>',
    }
    return build_zip(
        parts | {f"xl/{path}": xml for path, xml in zip(paths, sheets.values())}
    )


def build_zip(parts: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def xlsx(book: Workbook, datemode: int = 0) -> bytes:
    shared_strings: dict[str, int] = {}
    sheets = {}
    for name, grid in book.items():
        rows: dict[int, str] = {}
        for (row, column), value in sorted(grid.items()):
            column_letters = (chr(64 + column // 26) if column >= 26 else "") + chr(
                65 + column % 26
            )
            if isinstance(value, str):
                cell_xml = f't="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v>'
            else:
                cell_xml = (
                    f's="{int(isinstance(value, DateSerial))}"><v>{value:.17g}</v>'
                )
            rows[row + 1] = (
                rows.get(row + 1, "")
                + f'<c r="{column_letters}{row + 1}" {cell_xml}</c>'
            )
        rows_xml = "".join(
            f'<row r="{row_number}">{cells}</row>' for row_number, cells in rows.items()
        )
        sheets[name] = (
            f'<worksheet xmlns="{SPREADSHEET_NAMESPACE}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
    return build_xlsx_package(
        sheets,
        "".join(
            f"<si><t>{escape(text, {chr(13): '_x000D_'})}</t></si>"
            for text in shared_strings
        ),
        '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs>',
        f'<workbookPr date1904="{datemode}"/>',
    )


def record(record_type: int, data: bytes = b"") -> bytes:
    """Encode a single BIFF record."""
    return struct.pack("<HH", record_type, len(data)) + data


def build_substream(*records: bytes) -> bytes:
    return record(0x0809, b"\x00\x06" + bytes(14)) + b"".join(records) + record(0x000A)


def build_xls_package(global_records: bytes, sheets: dict[str, bytes]) -> bytes:
    """Build an XLS file from encoded workbook-level and per-sheet BIFF records."""

    def build_globals_substream(offsets: list[int]) -> bytes:
        sheet_entries = (
            record(
                0x0085,
                struct.pack("<I2xBB", offset, len(name), 1) + name.encode("utf-16-le"),
            )
            for name, offset in zip(sheets, offsets)
        )
        return build_substream(global_records, *sheet_entries)

    sheet_streams = [build_substream(records) for records in sheets.values()]
    globals_size = len(build_globals_substream([0] * len(sheet_streams)))
    offsets = [
        globals_size + sum(map(len, sheet_streams[:n]))
        for n in range(len(sheet_streams))
    ]
    return build_compound_file(
        build_globals_substream(offsets) + b"".join(sheet_streams)
    )


def xls(book: Workbook, datemode: int = 0, record_limit: int = 8224) -> bytes:
    shared_strings: dict[str, int] = {}
    sheets = {
        name: b"".join(
            (
                record(
                    0x00FD,
                    struct.pack(
                        "<3HI",
                        *position,
                        0,
                        shared_strings.setdefault(value, len(shared_strings)),
                    ),
                )
                if isinstance(value, str)
                else record(
                    0x0203,
                    struct.pack(
                        "<3Hd", *position, isinstance(value, DateSerial), value
                    ),
                )
            )
            for position, value in sorted(grid.items())
        )
        for name, grid in book.items()
    }
    styles = b"".join(
        record(0x00E0, struct.pack("<2xH16x", format_id)) for format_id in (0, 14)
    )
    global_records = record(0x0022, struct.pack("<H", datemode)) + styles
    return build_xls_package(
        global_records + _build_shared_string_table(list(shared_strings), record_limit),
        sheets,
    )


def build_compound_file(stream: bytes, name: str = "Workbook") -> bytes:
    """Build an OLE compound file with one stream, stored in mini sectors if under 4096 bytes."""

    def build_sector_chain(
        start_sector: int, size: int, sector_size: int = 512
    ) -> list[int]:
        return [*range(start_sector + 1, start_sector - (-size // sector_size)), _END]

    def pad_to_sector(data: bytes, fill_byte: bytes = b"\0") -> bytes:
        return data + fill_byte * (-len(data) % 512)

    def pack_uint32s(values: list[int]) -> bytes:
        return struct.pack(f"<{len(values)}I", *values)

    def build_directory_entry(entry_name: str, start_sector: int, size: int) -> bytes:
        encoded_name = f"{entry_name}\0".encode("utf-16-le")
        return struct.pack(
            "<64sH50xIQ", encoded_name, len(encoded_name), start_sector, size
        )

    use_mini_stream = len(stream) < 4096
    fat_sector_count = len(stream) // (512 * 120) + 1
    first_data_sector = fat_sector_count + 3
    fat = (
        [_TABLE] * fat_sector_count
        + [_END] * 3
        + build_sector_chain(first_data_sector, len(stream))
    )
    # The header lists the first 109 FAT sectors, and one DIFAT sector lists up to 127 more.
    difat = [*range(fat_sector_count), *[_FREE] * (109 + 127 - fat_sector_count)]
    directory = build_directory_entry(
        "Root Entry", first_data_sector, len(pad_to_sector(stream))
    )
    directory += build_directory_entry(
        name, 0 if use_mini_stream else first_data_sector, len(stream)
    )
    header = struct.pack(
        "<8s16x5H10x8I",
        *(bytes.fromhex("d0cf11e0a1b11ae1"), 0x3E, 3, 0xFFFE, 9, 6),
        *(fat_sector_count, fat_sector_count, 0, 4096, fat_sector_count + 1, 1),
        *((fat_sector_count + 2, 1) if fat_sector_count > 109 else (_END, 0)),
    )
    return b"".join(
        [
            header + pack_uint32s(difat[:109]),
            pack_uint32s(fat + [_FREE] * (128 * fat_sector_count - len(fat))),
            pad_to_sector(directory),
            pad_to_sector(
                pack_uint32s(
                    build_sector_chain(0, len(stream), 64)
                    if use_mini_stream
                    else [_FREE]
                ),
                b"\xff",
            ),
            pack_uint32s([*difat[109:], _END]),
            pad_to_sector(stream),
        ]
    )


def _build_shared_string_table(strings: list[str], record_limit: int) -> bytes:
    payloads = [struct.pack("<II", len(strings), len(strings))]
    for text in strings:
        is_utf16 = not text.isascii()
        data = text.encode("utf-16-le" if is_utf16 else "ascii")
        char_width = 1 + is_utf16
        if len(payloads[-1]) + 3 + char_width > record_limit:
            payloads.append(b"")
        payloads[-1] += struct.pack("<HB", len(data) // char_width, is_utf16)
        while len(data) > (
            free_bytes := (record_limit - len(payloads[-1])) // char_width * char_width
        ):
            payloads[-1:] = [payloads[-1] + data[:free_bytes], bytes([is_utf16])]
            data = data[free_bytes:]
        payloads[-1] += data
    return record(0x00FC, payloads[0]) + b"".join(
        record(0x003C, payload) for payload in payloads[1:]
    )
