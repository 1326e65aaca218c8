"""Read cells from an XLSX workbook (ECMA-376) with a streaming XML parser."""

import io
import posixpath
import re
from collections.abc import Iterator
from itertools import cycle
from typing import IO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from zipfile import ZipFile

from pricetide.sources.cell_formats import Cell, find_date_styles, to_typed_cells

SIGNATURE = b"PK\x03\x04"

_CHUNK_BYTES = 1 << 18
_ROW_START = re.compile(rb"<(?:\w+:)?row[\s/>]")
_UP_TO_LAST_ROW_END = re.compile(rb".*</(?:\w+:)?row>", re.DOTALL)
_ESCAPE = re.compile("_x(?![dD][89a-fA-F])([0-9a-fA-F]{4})_")


def read_cells(content: bytes, share: int = 0, shares: int = 1) -> Iterator[Cell]:
    """Yield the cells of split `share` out of `shares`.

    Chunks of each sheet's rows are assigned to splits round-robin.
    """
    archive = ZipFile(io.BytesIO(content))
    workbook_path = dict(_read_relationships(archive, "").values())["officeDocument"]
    relationships = _read_relationships(archive, workbook_path)
    paths = dict(relationships.values())
    workbook = ElementTree.fromstring(archive.read(workbook_path))
    if not workbook.tag.endswith("workbook"):
        raise ValueError("the document is not a workbook")
    properties = workbook.find("{*}workbookPr")
    datemode = int(
        properties is not None and properties.get("date1904") in ("1", "true")
    )
    shared_strings = (
        _strings(archive.open(paths["sharedStrings"]))
        if "sharedStrings" in paths
        else []
    )
    date_styles = (
        _parse_date_styles(archive.read(paths["styles"]))
        if "styles" in paths
        else frozenset()
    )
    chunk_mask = cycle(split_index == share for split_index in range(shares))
    for sheet in workbook.iterfind("{*}sheets/{*}sheet"):
        (rel_id,) = (value for name, value in sheet.items() if name.endswith("}id"))
        rel_type, path = relationships[rel_id]
        if rel_type == "worksheet":
            values = _iter_cell_values(
                _rows(archive.open(path), chunk_mask), shared_strings
            )
            yield from to_typed_cells(
                values, sheet.attrib["name"], date_styles, datemode
            )


def _read_relationships(archive: ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """Return the type and target path of each of a part's relationships, keyed by ID."""
    folder, name = posixpath.split(part)
    rels = ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    return {
        rel.attrib["Id"]: (
            posixpath.basename(rel.attrib["Type"]),
            posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                "/"
            ),
        )
        for rel in rels
    }


def _parse_date_styles(xml: bytes) -> frozenset[int]:
    styles = ElementTree.fromstring(xml)
    custom_formats = {
        int(entry.attrib["numFmtId"]): entry.get("formatCode", "")
        for entry in styles.iterfind("{*}numFmts/{*}numFmt")
    }
    format_ids = (
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return find_date_styles(format_ids, custom_formats)


def _strings(stream: IO[bytes]) -> list[str]:
    shared_strings = []
    for _, element in ElementTree.iterparse(stream):
        if _local_name(element.tag) == "si":
            shared_strings.append(_rich_text(element))
            element.clear()
    return shared_strings


def _rows(
    stream: IO[bytes], chunk_mask: Iterator[bool]
) -> Iterator[tuple[int, Element]]:
    """Yield the 0-based index and element of each row in the chunks selected by `chunk_mask`.

    Other chunks are not parsed, except the first and last, which hold the sheet's enclosing tags.
    """
    parser = ElementTree.XMLPullParser()
    row_no = 0
    for (chunk, is_first_or_last), is_assigned in zip(
        _iter_xml_chunks(stream), chunk_mask
    ):
        if not (is_assigned or is_first_or_last):
            row_no += len(_ROW_START.findall(chunk))
            continue
        parser.feed(chunk)
        for _, element in parser.read_events():
            if _local_name(element.tag) == "row":
                row_no = int(element.get("r", row_no + 1))
                if not 0 < row_no <= 2**31:
                    raise ValueError(f"bad row number {row_no}")
                if is_assigned:
                    yield row_no - 1, element
                element.clear()
    parser.close()


def _iter_xml_chunks(stream: IO[bytes]) -> Iterator[tuple[bytes, bool]]:
    """Split a sheet's XML at row boundaries, flagging the first and last chunks."""
    buffer, is_first = b"", True
    while data := stream.read(_CHUNK_BYTES):
        if rows_match := _UP_TO_LAST_ROW_END.match(data):
            yield buffer + rows_match.group(), is_first
            buffer, is_first = data[rows_match.end() :], False
        else:
            buffer += data
    yield buffer, True


def _iter_cell_values(
    rows: Iterator[tuple[int, Element]], shared_strings: list[str]
) -> Iterator[tuple[int, int, int, str | float]]:
    for row_no, row in rows:
        namespace = row.tag.removesuffix("row")
        column = -1
        for cell in row.findall(f"{namespace}c"):
            address = cell.get("r")
            column = (
                _column_number(address.rstrip("0123456789")) if address else column + 1
            )
            cell_type = cell.get("t", "n")
            raw_value = cell.findtext(f"{namespace}v")
            if cell_type == "inlineStr":
                yield row_no, column, 0, "".join(
                    map(_rich_text, cell.findall(f"{namespace}is"))
                )
            elif raw_value and cell_type == "n":
                yield row_no, column, int(cell.get("s", 0)), float(raw_value)
            elif raw_value and cell_type == "s":
                yield row_no, column, 0, shared_strings[int(raw_value)]
            elif raw_value and cell_type in ("str", "d"):
                yield row_no, column, 0, _unescape(raw_value)


def _rich_text(element: Element) -> str:
    """Return the text of a plain or rich text string, excluding phonetic hints."""
    if _local_name(element.tag) == "t":
        return _unescape(element.text or "")
    return "".join(
        _rich_text(part) for part in element if _local_name(part.tag) in ("t", "r")
    )


def _unescape(text: str) -> str:
    return _ESCAPE.sub(lambda match: chr(int(match[1], 16)), text)


def _local_name(tag: str) -> str:
    return tag.rpartition("}")[2]


def _column_number(letters: str) -> int:
    if not (0 < len(letters) <= 3 and letters.isascii() and letters.isalpha()):
        raise ValueError(f"bad column {letters!r}")
    number = 0
    for letter in letters.upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number - 1
