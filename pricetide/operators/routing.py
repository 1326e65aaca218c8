"""Route delivered files based only on their names."""

import json
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from pricetide.functions.globs import glob_to_regex

MAPPING = "mapping"
FEED = "feed"
ZIP = "zip"
UNMATCHED = "unmatched"
UNUSABLE = "unusable"

# Files with these statuses are loaded and archived. All others stay in the inbox.
PROCESSED_STATUSES = (MAPPING, FEED)

# Code mapping file names start with this prefix, followed by the competitor name.
MAPPING_PREFIX = "TSK_"


class _Rule(NamedTuple):
    """A name pattern and its routing target. The first matching rule in sort order applies."""

    is_feed: bool
    shortness: int
    idrival: int | None
    mask: str | None
    layout: str | None
    pattern: str

    @classmethod
    def of(cls, row: Row) -> "_Rule":
        return cls(**row.asDict() | {"layout": row.layout and row.layout.lower()})


def route_files(
    inbox: DataFrame,
    feed_formats: DataFrame,
    competitors: DataFrame,
    file_layouts: Collection[str],
    folder_layouts: Collection[str],
) -> DataFrame:
    """Add `status` and, where applicable, `idrival`, `mask` and `layout` to each inbox file.

    Files in a delivered folder are matched on the folder name. Code mappings take precedence, ZIP
    archives are skipped, and other files use the longest matching mask. A match is unusable unless
    its layout supports the entry type (plain file or folder).

    Patterns are maintained manually, one per sender, and do not grow with data volume. They are
    inlined in the query plan, so routing is a column expression and never shuffles file content.
    """
    rules = sorted(map(_Rule.of, _routing_rules(feed_formats, competitors).collect()))
    matched = _match_rules(
        inbox.withColumn("entry", F.coalesce("folder", "file_name")), rules
    )
    layout = F.col("layout")
    is_usable = F.when(F.isnull("folder"), layout.isin(*file_layouts)).otherwise(
        layout.isin(*folder_layouts)
    )
    is_zip = F.col("entry").contains(".zip")
    status = (
        F.when(F.isnotnull("idrival"), MAPPING)
        .when(is_zip, ZIP)
        .when(F.isnull("mask"), UNMATCHED)
        .when(is_usable, FEED)
        .otherwise(UNUSABLE)
    )
    null_if_zip = {name: F.when(~is_zip, F.col(name)) for name in ("mask", "layout")}
    routed = matched.withColumns({"status": status} | null_if_zip)
    return routed.select(*inbox.columns, "status", "idrival", "mask", "layout")


def _routing_rules(feed_formats: DataFrame, competitors: DataFrame) -> DataFrame:
    """Return the distinct rules with the columns of `_Rule`. Layout case is not normalized."""
    mask = F.col("mask")
    substring_pattern = F.concat(F.lit("*"), mask, F.lit("*"))
    mapping_rules = competitors.select(
        F.lit(False).alias("is_feed"),
        F.negative(F.length("namerival")).alias("shortness"),
        "idrival",
        F.concat(F.lit(MAPPING_PREFIX), "namerival", F.lit("*")).alias("pattern"),
    )
    feed_rules = feed_formats.where(F.isnotnull("layout")).select(
        F.lit(True).alias("is_feed"),
        F.negative(F.length(mask)).alias("shortness"),
        mask,
        "layout",
        F.when(mask.contains("*"), mask).otherwise(substring_pattern).alias("pattern"),
    )
    rules = mapping_rules.unionByName(feed_rules, allowMissingColumns=True)
    return rules.where(F.isnotnull("pattern")).distinct()


def _match_rules(entries: DataFrame, rules: list[_Rule]) -> DataFrame:
    """Match all patterns in order using a single regex alternation.

    The name is prefixed with a marker, which each alternative captures in its own group. Replacing
    the match with all groups, comma-separated, puts the marker at the matching rule's position.
    """
    regexes = [*(glob_to_regex(rule.pattern) for rule in rules), glob_to_regex("*")]
    combined_regex = rf"\A(?:{'|'.join(f'(!){regex}' for regex in regexes)})"
    replacement = ",".join(f"${index + 1}" for index in range(len(regexes)))
    position = F.instr(
        F.regexp_replace(F.concat(F.lit("!"), "entry"), combined_regex, replacement),
        "!",
    )
    targets = F.from_json(
        F.lit(json.dumps([rule._asdict() for rule in rules])),
        "array<struct<idrival: bigint, mask: string, layout: string>>",
    )
    return entries.select("*", F.inline_outer(F.slice(targets, position, 1)))
