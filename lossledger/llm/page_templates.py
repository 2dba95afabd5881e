"""Infer each host's page template from equivalence classes of tokens.

A token's occurrence vector holds its count in each of the host's pages. Tokens generated by the same part of a
template have the same vector, so they form an equivalence class. A class is valid if it is frequent, contains markup,
and appears in a consistent order within the slots of one enclosing class. The valid classes, nested by slot, form
the template. (Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages", SIGMOD 2003.)

Vectors are never materialized. Each one's signature is a sum over pages, so hosts of any size aggregate in parallel.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lossledger.llm.page_outline import NUM_TOKEN_KINDS, TEXT
from lossledger.operators.skew import broadcast_or_salt
from lossledger.storage import Scratch, stage

# Minimum fraction of a token's occurrences that must share a position. The rest are attributed to malformed pages.
MIN_AGREEMENT = 0.9
# Sentinel slot for the outermost class.
NO_SLOT = -1

_POSITIONS_SCHEMA = (
    "host string, token long, position int, slot long, around long, seen long"
)


def infer_templates(
    skeletons: DataFrame, *, min_pages: int = 4, min_share: float = 0.05
) -> DataFrame:
    """Return one row per template token, given staged rows of ``host``, ``tokens`` and ``counts`` for each page.

    A class must occur in at least ``min_pages`` pages and at least ``min_share`` of its host's pages. This also
    bounds the template size to ``1 / min_share`` times the token count of the host's average page.

    Each row has the ``host``, the ``token``, its ``class_id`` and its ``position`` in that class. ``slot`` is the
    token of the enclosing class that it most often follows. A class that spans several slots is treated as one class
    per slot. ``pages`` and ``occurrences`` are the token's page count and total count, and ``prose`` is its mean
    prose length over the pages that contain it.
    """
    with Scratch(skeletons.sparkSession, "templates") as scratch:
        page_counts = scratch.stage(
            skeletons.groupBy("host").agg(F.count("*").alias("host_pages")), "hosts"
        )
        tokens = scratch.stage(
            _compute_occurrence_signatures(skeletons).where(
                F.col("pages") >= min_pages
            ),
            "tokens",
        )
        frequent_tokens = broadcast_or_salt(tokens, page_counts, "host").where(
            F.col("pages") >= min_share * F.col("host_pages")
        )
        classes = scratch.stage(
            _filter_large_classes(frequent_tokens.drop("host_pages"), "class_id"),
            "classes",
        )
        with_positions = classes.join(
            _find_modal_positions(skeletons, classes, scratch), ["host", "token"]
        )
        stable_tokens = with_positions.where(
            F.col("seen") >= MIN_AGREEMENT * F.col("occurrences")
        ).drop("seen")
        return stage(
            _filter_large_classes(stable_tokens, "class_id", "slot"), "templates"
        )


def iter_token_positions(
    tokens: Sequence[int], class_by_token: Mapping[int, int]
) -> Iterator[tuple[int, int, int]]:
    """Yield each token that belongs to a class, with its position in the current class instance and its slot."""
    class_sizes = Counter(class_by_token.values())
    seen_counts = Counter()
    # Stack of classes with an unfinished instance, outermost first, each mapped to (slot, latest token).
    open_classes: dict[int, tuple[int, int]] = {}
    for token in tokens:
        if (class_id := class_by_token.get(token)) is None:
            continue
        if class_id in open_classes:
            while (innermost := open_classes.popitem())[0] != class_id:
                pass
            slot = innermost[1][0]
        else:
            slot = next(reversed(open_classes.values()))[1] if open_classes else NO_SLOT
        position = seen_counts[class_id] % class_sizes[class_id]
        seen_counts[class_id] += 1
        if position + 1 < class_sizes[class_id]:
            open_classes[class_id] = slot, token
        yield token, position, slot


def _compute_occurrence_signatures(skeletons: DataFrame) -> DataFrame:
    """Aggregate token statistics per host, with the signature of each token's occurrence vector as ``class_id``."""
    with_page_ids = skeletons.withColumn("page", F.xxhash64("tokens"))
    token_counts = with_page_ids.select("host", "page", F.inline("counts"))
    signature = F.sum(F.xxhash64("page", "count").cast("decimal(19, 0)") % 10**18)
    return token_counts.groupBy("host", "token").agg(
        F.xxhash64(signature, F.count("*")).alias("class_id"),
        F.count("*").alias("pages"),
        F.sum("count").alias("occurrences"),
        (F.sum("prose") / F.count("*")).alias("prose"),
    )


def _filter_large_classes(tokens: DataFrame, *class_key: str) -> DataFrame:
    """Keep classes with at least two tags. Text tokens that merely co-occur are a shared passage, not a template."""
    tag_count = F.count_if(F.col("token") % NUM_TOKEN_KINDS != TEXT).over(
        Window.partitionBy("host", *class_key)
    )
    return tokens.withColumn("tags", tag_count).where(F.col("tags") >= 2).drop("tags")


def _find_modal_positions(
    skeletons: DataFrame, classes: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the most frequent ``position`` and ``slot`` of each token that belongs to a class.

    ``seen`` counts the token's occurrences at that position across all slots of the enclosing class.
    """
    schema = to_arrow_schema(StructType.fromDDL(_POSITIONS_SCHEMA))

    def count_positions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, class_cache = Counter(), {}
            for host, tokens, class_map in zip(
                batch["host"].to_pylist(), batch["tokens"], batch["class_of"]
            ):
                if host not in class_cache:
                    class_cache[host] = dict(class_map.as_py())
                counts.update(
                    (host, *occurrence)
                    for occurrence in iter_token_positions(
                        tokens.values.to_numpy().tolist(), class_cache[host]
                    )
                )
            if counts:
                enclosing_classes = [
                    class_cache[host].get(slot) for host, _, _, slot in counts
                ]
                yield pa.record_batch(
                    [
                        *map(list, zip(*counts)),
                        enclosing_classes,
                        list(counts.values()),
                    ],
                    schema,
                )

    class_map = F.map_from_entries(F.collect_list(F.struct("token", "class_id"))).alias(
        "class_of"
    )
    classes_by_host = scratch.stage(
        classes.groupBy("host").agg(class_map), "classes-by-host"
    )
    positions = broadcast_or_salt(
        skeletons["host", "tokens"], classes_by_host, "host", "inner"
    ).mapInArrow(count_positions, _POSITIONS_SCHEMA)
    group_cols = ["host", "token", "position", "around"]
    total_seen = F.sum("seen").alias("seen")
    slot_counts = positions.groupBy(*group_cols, "slot").agg(total_seen)
    position_counts = slot_counts.groupBy(*group_cols).agg(
        total_seen, F.max(F.struct("seen", "slot"))["slot"].alias("slot")
    )
    modal_positions = position_counts.groupBy("host", "token").agg(
        F.max(F.struct("seen", "position", "slot")).alias("usual")
    )
    return modal_positions.select("host", "token", "usual.*")
