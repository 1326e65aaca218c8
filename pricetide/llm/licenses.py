"""Detect license notices anywhere in a document using MinHash LSH over sliding windows.

Templates are grouped into length classes. For each class, a text is scanned with windows of twice
that length and 50% overlap, so every occurrence fits entirely in some window. A window containing a
template has a known minimum Jaccard similarity with it, and each class uses enough bands to make a
collision almost certain at that similarity. Candidates are verified by exact shingle containment.
"""

import math
import re
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricetide.llm import license_notices
from pricetide.llm.arrays import mix_hash64, hash_shingles, slice_text_batches
from pricetide.llm.frames import (
    join_with_auto_broadcast,
    deduplicate_by_id,
    repartition_if_small,
    select_texts,
)
from pricetide.llm.license_notices import STANDARD_NOTICES, TERMS, LicenseTemplate
from pricetide.operators.joins import lookup
from pricetide.session import pickle_modules_by_value
from pricetide.stores.folder import checkpoint_result, scratch_folder

pickle_modules_by_value(license_notices, sys.modules[__name__])

SHINGLE_WORDS = 3
ROWS_PER_BAND = 2

# Minimum headroom for words inserted into a notice, as a multiple of the template length.
STRETCH = 1.25

_WORD = re.compile(r"[^\W_]+")
_SLICE_BYTES = 1 << 20
_WINDOWS_PER_BATCH = 2048
_FILTER_BITS = 20
_WINDOW_KEY = ["doc_id", "reach", "window"]
_WINDOW_SCHEMA = """doc_id long, reach long, window long, bands array<long>,
    found array<struct<shingle: long, start: long, end: long>>"""

# Drop a match that overlaps one with higher containment, such as another version of its license.
_BEST_OVERLAPPING_MATCHES_SQL = """filter(matches, own -> not exists(matches, other ->
    other.start < own.end and own.start < other.end and other.containment > own.containment
))"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = STANDARD_NOTICES,
    min_containment: float = 0.8,
    recall: float = 0.999,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Detect the license notices in each document, ignoring case and punctuation.

    Null or empty texts have no matches. Rows with a null id are dropped, and duplicate ids keep the
    greatest text. Ties between matches of the same license go to the earliest match. Texts are
    never truncated, other columns are ignored, and empty input produces empty output.

    Args:
        templates: The notice templates to search for, each at least three words long.
        min_containment: The fraction of a template's shingles that a single window must contain.
        recall: The minimum probability that such a window collides with the template.

    Returns:
        One row per document with `doc_id`, its sorted `licenses`, their most restrictive `terms`,
        and `matches`: the `start` and `end` character offsets and `containment` for each license.
    """
    spark = docs.sparkSession
    texts = deduplicate_by_id(select_texts(docs, id_col, text_col))
    search = BandedSearch.of(templates, min_containment, recall)
    catalog = spark.createDataFrame(search.catalog(templates))
    schema = StructType.fromDDL(_WINDOW_SCHEMA)
    windows = repartition_if_small(texts).mapInArrow(
        partial(
            _generate_window_batches, search=search, schema=to_arrow_schema(schema)
        ),
        schema,
    )
    with scratch_folder(spark) as scratch:
        windows = scratch.save(windows, "windows")
        window_bands = windows.select(*_WINDOW_KEY, F.explode("bands").alias("band"))
        template_bands = catalog.select(
            "template", "reach", F.explode("bands").alias("band")
        )
        collisions = join_with_auto_broadcast(
            window_bands, template_bands, ["reach", "band"], spread_by=["doc_id"]
        )
        candidates = (
            collisions.drop("band").distinct().join(windows.drop("bands"), _WINDOW_KEY)
        )
        template_details = catalog.drop("reach", "bands")
        candidates = lookup(
            candidates, template_details, ["template"], spread_by=["doc_id"]
        )
        best_matches = checkpoint_result(
            _select_best_matches(candidates, min_containment)
        )
    strictest_terms = F.try_element_at(
        F.array_intersect(F.lit([*TERMS]), "matches.terms"), F.lit(-1)
    )
    return (
        texts.select("doc_id")
        .join(best_matches, "doc_id", "left")
        .withColumn("matches", F.ifnull("matches", F.array()))
        .select(
            "doc_id",
            F.sort_array("matches.license").alias("licenses"),
            strictest_terms.alias("terms"),
            "matches",
        )
    )


def compute_band_count(similarity: float, recall: float) -> int:
    """Return the band count needed for a collision probability of `recall` at this Jaccard similarity."""
    return math.ceil(math.log1p(-recall) / math.log1p(-(similarity**ROWS_PER_BAND)))


@dataclass(frozen=True)
class BandedSearch:
    """The MinHash LSH parameters a task needs to sketch windows.

    Attributes:
        vocabulary: The sorted shingles of all templates. Window sketches use only these shingles,
            which can only increase similarity to a template and leaves most windows empty.
        bands: The band count per length class, keyed by `reach` (the maximum occurrence length).
        least_shingles: The minimum number of shingles a window needs to match, per length class.
    """

    vocabulary: np.ndarray
    bands: dict[int, int]
    least_shingles: dict[int, int]

    @classmethod
    def of(
        cls, templates: Sequence[LicenseTemplate], min_containment: float, recall: float
    ) -> "BandedSearch":
        if not (templates and 0 < min_containment <= 1 and 0 < recall < 1):
            raise ValueError(
                "give templates, a containment in (0, 1] and a recall in (0, 1)"
            )
        shingle_sets = []
        band_counts = {}
        min_shingles = {}
        for template in templates:
            shingles, max_length = _template_shingles(template)
            min_overlap = max(math.floor(min_containment * len(shingles)), 1)
            required_bands = compute_band_count(
                min_overlap / (2 * max_length + len(shingles) - min_overlap), recall
            )
            band_counts[max_length] = max(
                required_bands, band_counts.get(max_length, required_bands)
            )
            min_shingles[max_length] = min(
                min_overlap, min_shingles.get(max_length, min_overlap)
            )
            shingle_sets.append(shingles)
        return cls(np.unique(np.concatenate(shingle_sets)), band_counts, min_shingles)

    def sketch(self, shingles: np.ndarray, max_length: int) -> np.ndarray:
        """Return one LSH key per band, combining the MinHash values of that band's rows."""
        seeds = mix_hash64(
            np.arange(self.bands[max_length] * ROWS_PER_BAND, dtype=np.uint64)
        )
        minhashes = mix_hash64(shingles.view(np.uint64)[:, None] ^ seeds).min(axis=0)
        return minhashes.reshape(-1, ROWS_PER_BAND).sum(axis=1).view(np.int64)

    def catalog(self, templates: Sequence[LicenseTemplate]) -> pa.Table:
        """Build a table with one row per template, including its shingles and band keys."""
        rows = []
        for template_id, template in enumerate(templates):
            shingles, max_length = _template_shingles(template)
            metadata = {
                "template": template_id,
                "license": template.license,
                "terms": template.terms,
            }
            features = {
                "shingles": shingles,
                "reach": max_length,
                "bands": self.sketch(shingles, max_length),
            }
            rows.append(metadata | features)
        return pa.Table.from_pylist(rows)

    def windows(
        self, text: str, shingles: np.ndarray, positions: np.ndarray
    ) -> Iterator[dict]:
        """Yield candidate windows, given the `positions` of the text's in-vocabulary shingles."""
        spans = [word.span() for word in _WORD.finditer(text)]
        hits = [
            (int(shingles[pos]), spans[pos][0], spans[pos + SHINGLE_WORDS - 1][1])
            for pos in positions
        ]
        for max_length, min_shingles in self.least_shingles.items():
            for window in np.unique(positions // max_length).tolist():
                start, end = np.searchsorted(
                    positions, [window * max_length, (window + 2) * max_length]
                )
                if end - start >= min_shingles:
                    band_keys = self.sketch(shingles[positions[start:end]], max_length)
                    yield dict(
                        reach=max_length,
                        window=window,
                        bands=band_keys,
                        found=hits[start:end],
                    )


def _hash_text_shingles(text: str) -> np.ndarray:
    words = " ".join(_WORD.findall(text)).lower().encode().split()
    if len(words) < SHINGLE_WORDS:
        return np.empty(0, np.int64)
    return hash_shingles(words, SHINGLE_WORDS).view(np.int64)


def _template_shingles(template: LicenseTemplate) -> tuple[np.ndarray, int]:
    """Return a template's distinct shingles and its maximum occurrence length, a power of two."""
    shingles = _hash_text_shingles(template.text)
    if not len(shingles) or template.terms not in TERMS:
        raise ValueError(
            f"a template of {template.license} is too short or has unknown terms"
        )
    return np.unique(shingles), 1 << math.ceil(math.log2(len(shingles) * STRETCH))


def _generate_window_batches(
    batches: Iterator[pa.RecordBatch], search: BandedSearch, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = _generate_window_rows(batches, search)
    while chunk := list(islice(rows, _WINDOWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def _generate_window_rows(
    batches: Iterator[pa.RecordBatch], search: BandedSearch
) -> Iterator[dict]:
    vocabulary = search.vocabulary
    mask = (1 << _FILTER_BITS) - 1
    bloom_filter = np.zeros(mask + 1, bool)
    bloom_filter[vocabulary & mask] = True
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        for doc_id, text in zip(*batch.to_pydict().values()):
            shingles = _hash_text_shingles(text)
            positions = np.flatnonzero(bloom_filter[shingles & mask])
            nearest = vocabulary.take(
                np.searchsorted(vocabulary, shingles[positions]), mode="clip"
            )
            positions = positions[nearest == shingles[positions]]
            for window in (
                search.windows(text, shingles, positions) if len(positions) else ()
            ):
                yield {"doc_id": doc_id} | window


def _select_best_matches(candidates: DataFrame, min_containment: float) -> DataFrame:
    """Verify candidates by exact containment and collect each document's best match per license."""
    shared_shingles = F.array_intersect("found.shingle", "shingles")
    template_hits = F.filter(
        "found", lambda hit: F.array_contains("shingles", hit["shingle"])
    )
    match = F.struct(
        F.array_min("passage.start").alias("start"),
        F.array_max("passage.end").alias("end"),
        "license",
        "terms",
        "containment",
    )
    return (
        candidates.withColumn(
            "containment", F.size(shared_shingles) / F.size("shingles")
        )
        .where(F.col("containment") >= min_containment)
        .withColumn("passage", template_hits)
        .groupBy("doc_id", "license")
        .agg(
            F.min(F.struct(-F.col("containment"), match.alias("match")))["match"].alias(
                "match"
            )
        )
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("match")).alias("matches"))
        .withColumn("matches", F.expr(_BEST_OVERLAPPING_MATCHES_SQL))
    )
