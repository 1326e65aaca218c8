"""Read cells from an XLS workbook: BIFF8 records (MS-XLS) inside a compound file (MS-CFB)."""

import struct
from collections.abc import Iterator, Sequence

from pricetide.sources.cell_formats import Cell, find_date_styles, to_typed_cells

SIGNATURE = b"\xd0\xcf\x11\xe0\xa1\xb1\x1a\xe1"

# Record types, named as in the specification.
FORMULA = 0x0006
EOF = 0x000A
DATE1904 = 0x0022
FILEPASS = 0x002F
CONTINUE = 0x003C
BOUNDSHEET = 0x0085
MULRK = 0x00BD
RSTRING = 0x00D6
XF = 0x00E0
SST = 0x00FC
LABELSST = 0x00FD
NUMBER = 0x0203
LABEL = 0x0204
STRING = 0x0207
RK = 0x027E
FORMAT = 0x041E
BOF = 0x0809

_MAX_REGULAR_SECTOR = 0xFFFFFFFA
_MINI_SECTOR_SIZE = 64
_WORKSHEET = 0


def read_cells(content: bytes, share: int = 0, shares: int = 1) -> Iterator[Cell]:
    """Yield the cells of split `share` out of `shares`.

    Whole sheets, at most 65,536 rows each, are assigned to splits round-robin.
    """
    stream = _read_workbook_stream(content)
    datemode = 0
    shared_strings = []
    sheets = []
    format_ids = []
    custom_formats = {}
    for record_type, parts in _iter_records(stream, 0):
        payload = parts[0]
        if record_type == FILEPASS:
            raise ValueError("the workbook is encrypted")
        if record_type == DATE1904:
            datemode = int(payload[0] == 1)
        elif record_type == FORMAT:
            custom_formats[_unpack_uint(payload[:2])] = _StringReader(parts, 2).read()
        elif record_type == XF:
            format_ids.append(_unpack_uint(payload[2:4]))
        elif record_type == BOUNDSHEET and payload[5] == _WORKSHEET:
            sheets.append(
                (_StringReader(parts, 6).read(length_size=1), _unpack_uint(payload[:4]))
            )
        elif record_type == SST:
            reader = _StringReader(parts, 8)
            shared_strings = [reader.read() for _ in range(_unpack_uint(payload[4:8]))]
    date_styles = find_date_styles(format_ids, custom_formats)
    for name, offset in sheets[share::shares]:
        yield from to_typed_cells(
            _iter_cell_values(stream, offset, shared_strings),
            name,
            date_styles,
            datemode,
        )


def _iter_cell_values(
    stream: bytes, offset: int, shared_strings: list[str]
) -> Iterator[tuple[int, int, int, str | float]]:
    formula_header = None
    for record_type, parts in _iter_records(stream, offset):
        payload = parts[0]
        if record_type == NUMBER:
            yield struct.unpack_from("<3Hd", payload)
        elif record_type == LABELSST:
            *cell_header, index = struct.unpack_from("<3HI", payload)
            yield *cell_header, shared_strings[index]
        elif record_type in (RK, MULRK):
            row, first_column = struct.unpack_from("<2H", payload)
            numbers = struct.iter_unpack(
                "<Hi", payload[4:10] if record_type == RK else payload[4:-2]
            )
            for column, (style, packed) in enumerate(numbers, first_column):
                yield row, column, style, _decode_rk_number(packed)
        elif record_type in (LABEL, RSTRING):
            yield *struct.unpack_from("<3H", payload), _StringReader(parts, 6).read()
        elif record_type == FORMULA and payload[12:14] != b"\xff\xff":
            yield struct.unpack_from("<3Hd", payload)
        elif record_type == FORMULA:
            formula_header = struct.unpack_from("<3H", payload)
        elif record_type == STRING and formula_header:
            yield *formula_header, _StringReader(parts, 0).read()
            formula_header = None


def _decode_rk_number(packed: int) -> float:
    """Decode an RK value: a 30-bit integer or a double's upper bits, optionally divided by 100."""
    if packed & 2:
        number = float(packed >> 2)
    else:
        (number,) = struct.unpack("<d", struct.pack("<4xi", packed & ~3))
    return number / 100 if packed & 1 else number


def _iter_records(stream: bytes, offset: int) -> Iterator[tuple[int, list[bytes]]]:
    """Yield a substream's records with their CONTINUE payloads, skipping embedded charts."""
    if struct.unpack_from("<H2xH", stream, offset) != (BOF, 0x0600):
        raise ValueError("not a BIFF8 workbook")
    depth, current_type, parts = 0, None, []
    while True:
        record_type, size = struct.unpack_from("<2H", stream, offset)
        offset += 4 + size
        if record_type != CONTINUE:
            if depth == 1:
                yield current_type, parts
            depth += (record_type == BOF) - (record_type == EOF)
            if not depth:
                return
            current_type, parts = record_type, []
        parts.append(stream[offset - size : offset])


class _StringReader:
    """Reads successive strings from a record, across CONTINUE record boundaries."""

    def __init__(self, parts: list[bytes], offset: int):
        self._parts = parts[:0:-1]
        self._part, self._offset = parts[0], offset

    def read(self, length_size: int = 2) -> str:
        remaining = _unpack_uint(self._take(length_size))
        (flags,) = self._take(1)
        trailer_size = 4 * _unpack_uint(self._take(2)) if flags & 8 else 0
        trailer_size += _unpack_uint(self._take(4)) if flags & 4 else 0
        utf16_bytes = b""
        while remaining:
            if self._offset == len(self._part):
                # Each CONTINUE record has its own flag for one- or two-byte characters.
                (flags,) = self._take(1)
            width = 1 + (flags & 1)
            count = max(1, min(remaining, (len(self._part) - self._offset) // width))
            data = self._take(count * width)
            utf16_bytes += (
                data if width == 2 else data.decode("latin-1").encode("utf-16-le")
            )
            remaining -= count
        self._take(trailer_size)
        return utf16_bytes.decode("utf-16-le", "replace")

    def _take(self, size: int) -> bytes:
        data = self._part[self._offset : self._offset + size]
        self._offset += len(data)
        while len(data) < size:
            self._part = self._parts.pop()
            self._offset = min(size - len(data), len(self._part))
            data += self._part[: self._offset]
        return data


def _read_workbook_stream(content: bytes) -> bytes:
    """Reassemble the Workbook stream from the sectors of the compound file."""
    sector_shift, directory_start, mini_stream_cutoff, mini_fat_start, difat_sector = (
        struct.unpack_from("<H16xI4x2I4xI", content, 30)
    )
    size = 1 << sector_shift
    sectors = memoryview(content)[size:]
    fat_sectors = list(_unpack_uint32s(content[76:512]))
    while difat_sector <= _MAX_REGULAR_SECTOR and len(fat_sectors) * size < len(
        content
    ):
        *difat_entries, difat_sector = _unpack_uint32s(
            sectors[difat_sector * size : (difat_sector + 1) * size]
        )
        fat_sectors += difat_entries
    fat = _unpack_uint32s(
        b"".join(sectors[n * size : (n + 1) * size] for n in fat_sectors)
    )
    entries = list(
        struct.iter_unpack(
            "<64sH50x2I4x", _read_sector_chain(sectors, size, fat, directory_start)
        )
    )
    for name, name_size, start_sector, length in entries:
        if name[:name_size].decode("utf-16-le", "replace").lower() != "workbook\0":
            continue
        if length < mini_stream_cutoff:
            mini_stream = _read_sector_chain(sectors, size, fat, entries[0][2])
            mini_fat = _unpack_uint32s(
                _read_sector_chain(sectors, size, fat, mini_fat_start)
            )
            stream = _read_sector_chain(
                mini_stream, _MINI_SECTOR_SIZE, mini_fat, start_sector
            )
        else:
            stream = _read_sector_chain(sectors, size, fat, start_sector)
        if len(stream) < length:
            raise ValueError("the workbook is cut off")
        return stream[:length]
    raise ValueError("the compound file holds no workbook")


def _read_sector_chain(
    sectors: bytes | memoryview, size: int, links: Sequence[int], sector: int
) -> bytes:
    chunks = []
    while sector <= _MAX_REGULAR_SECTOR:
        if max(sector, len(chunks)) * size >= len(sectors):
            raise ValueError("the workbook is cut off")
        chunks.append(sectors[sector * size : (sector + 1) * size])
        sector = links[sector]
    return b"".join(chunks)


def _unpack_uint32s(data: bytes | memoryview) -> tuple[int, ...]:
    return struct.unpack(f"<{len(data) // 4}I", data)


def _unpack_uint(data: bytes) -> int:
    return int.from_bytes(data, "little")
