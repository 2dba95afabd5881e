"""Load records into a warehouse: categories, then models, then facts.

Each step appends only the rows that are not yet stored, and each append is atomic. An interrupted
load can therefore be resumed by rerunning it, and no fact can reference a dimension row that was
not written. Existing keys are looked up through :mod:`lossledger.bookkeeping`, so a routine
load neither scans existing facts nor reparses old pages.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossledger.bookkeeping.key_index import KeyIndex
from lossledger.functions.dates import DateWindow, date_literal
from lossledger.operators import dating, legacy, reconcile
from lossledger.operators.dating import DEFAULT_POST_HOST, EvidenceLogs
from lossledger.operators.entries import landing_targets, resolve_links
from lossledger.operators.reconcile import (
    CategoryKeyFn,
    Provenance,
    by_exact_name,
    by_loose_name_and_bucket,
)
from lossledger.operators.report import expand_units
from lossledger.operators.skew import JoinFn, choose_join_strategy
from lossledger.operators.star import (
    StarSchemaView,
    entry_key,
    loss_key,
    denormalise_facts,
)
from lossledger.schemas import CATEGORIES, FACTS, MODELS
from lossledger.sources.warehouse import ParquetWarehouse, Warehouse, WarehouseCopy
from lossledger.storage import Scratch, stage, run_concurrently

# Writes rejected rows, given the quarantine table's name and the rows.
QuarantineFn = Callable[[str, DataFrame], object]
# Writes any table, given its name and rows, and returns the stored table.
PublishFn = Callable[[str, DataFrame], DataFrame]

_KEY_FUNCTIONS = {"entry_key": entry_key, "loss_key": loss_key}
_ALREADY_LOGGED = "already_logged"


class _ClassifiedRecords(NamedTuple):
    """Classified legacy records, with their rejects, per-file summary, dimension rows added and key index."""

    records: DataFrame
    rejects: DataFrame
    accounts: DataFrame
    added: dict[str, int]
    index: KeyIndex


def load_entries(
    links: DataFrame,
    landing_pages: DataFrame,
    evidence: EvidenceLogs,
    warehouse: Warehouse,
    quarantine: QuarantineFn,
    provenance: Provenance,
    window: DateWindow,
    post_host: str = DEFAULT_POST_HOST,
    in_arrival_order: bool = False,
    post_load_hook: Callable[[DataFrame, KeyIndex], object] | None = None,
) -> dict[str, int]:
    """Append one dated fact per unit of each new entry, and return the number of rows added per table.

    ``links`` holds the entries before link resolution, so evidence is parsed only for new entries.
    Every new entry is either loaded as facts or quarantined with a reason.

    Entries are deduplicated to their earliest fetch. A stream cannot wait for that fetch, so
    ``in_arrival_order`` uses the first page to arrive on which the entry is valid.
    ``post_load_hook`` is called with the staged links and the index after the facts are appended.
    """
    with Scratch(warehouse.spark, "load") as scratch:
        links, join, index, max_ids = _stage_with_key(
            links, "entry_key", scratch, warehouse
        )
        rows_added = _append_new_dimension_rows(
            links, warehouse, by_exact_name, max_ids, quarantine, scratch
        )
        if in_arrival_order:
            new_entries = join(
                links,
                index.already_logged(links, "entry_key"),
                "entry_key",
                "left_anti",
            )
        else:
            new_entries = reconcile.filter_new_entries(
                links, index.keys_for(links, "entry_key"), scratch
            )
        new_entries, counts = scratch.stage_counting(
            new_entries, "unseen", rows=F.lit(True)
        )
        join, reason = choose_join_strategy(
            counts["rows"]
        ), reconcile.entry_reject_reason(has_model=F.isnotnull("model_id"))
        candidates = reconcile.with_foreign_keys(
            new_entries, warehouse, by_exact_name, join
        ).withColumn("reason", reason)
        if in_arrival_order:
            candidates = reconcile.first_sightings(
                candidates, "entry_key", None, ["reason", "page_id"]
            )
        targets = landing_targets(
            dating.filter_to_cited_links(
                landing_pages, new_entries.select("link_original"), counts["rows"]
            )
        )
        candidates, valid_count = _stage_with_duplicate_flag(
            resolve_links(candidates, targets, "page_id", join),
            "entry_key",
            scratch,
            index,
        )
        candidates = candidates.withColumn(
            "reason",
            F.coalesce("reason", F.when(F.col("is_renamed_copy"), _ALREADY_LOGGED)),
        )

        def append_facts() -> int:
            accepted = candidates.filter(F.isnull("reason"))
            link_dates = dating.date_evidence(
                evidence.narrowed_to(accepted, valid_count), window, post_host
            )
            units = expand_units(dating.attach_dates(accepted, link_dates, join))
            return warehouse.append(FACTS, reconcile.project_facts(units, provenance))

        write_rejects = partial(
            quarantine,
            "rejected_entries",
            _select_rejects(candidates, [*links.columns, "link_final"]),
        )
        rows_added[FACTS], _ = run_concurrently(
            warehouse.spark, append_facts if valid_count else lambda: 0, write_rejects
        )
        index.catch_up(rows_added[FACTS])
        if post_load_hook:
            post_load_hook(links, index)
        return rows_added


def load_legacy_lines(
    lines: DataFrame,
    warehouse: Warehouse,
    publish: PublishFn,
    provenance: Provenance,
    event_date: date,
) -> dict[str, int]:
    """Append one fact dated ``event_date`` per new record in ``lines``, and return the number of rows added per table.

    Every file is summarised in ``file_accounts``. Files with no loadable records are also quarantined.
    """
    with Scratch(warehouse.spark, "load") as scratch:
        classified = _classify_legacy_lines(lines, warehouse, publish, scratch)
        units = classified.records.filter(F.col("fate") == "appended").withColumn(
            "event_date", date_literal(event_date)
        )

        def publish_file_accounts() -> None:
            accounts = publish("file_accounts", classified.accounts)
            publish(
                "rejected_files",
                accounts.select("file_name", F.col("problem").alias("reason")).dropna(),
            )

        facts_added, _, _ = run_concurrently(
            warehouse.spark,
            partial(
                warehouse.append, FACTS, reconcile.project_facts(units, provenance)
            ),
            partial(publish, "rejected_records", classified.rejects),
            publish_file_accounts,
        )
        classified.index.catch_up(facts_added)
        return {**classified.added, FACTS: facts_added}


def publish_legacy_file_accounts(
    lines: DataFrame, warehouse: ParquetWarehouse, publish: PublishFn
) -> DataFrame:
    """Dry-run a load of ``lines`` and publish its ``file_accounts`` without modifying the warehouse."""
    with Scratch(warehouse.spark, "accounts") as scratch:
        classified = _classify_legacy_lines(
            lines, WarehouseCopy(warehouse), lambda name, rejects: None, scratch
        )
        return publish("file_accounts", classified.accounts)


def add_categories(entries: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Run only the first load step: append the entries' new categories and return them."""
    _, max_ids = _open_index(warehouse)
    category_rows = reconcile.build_new_category_rows(
        entries, warehouse, by_exact_name, max_ids[CATEGORIES]
    )
    category_rows = stage(category_rows, "new-categories")
    warehouse.append(CATEGORIES, category_rows)
    return category_rows


def add_models(entries: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append only the new categories and models. Return the new models, with an ``id`` for those appended."""
    names = entries.select("equipment_type", "category", "model", "producer").distinct()
    names, (_, max_ids) = run_concurrently(
        warehouse.spark, partial(stage, names, "names"), partial(_open_index, warehouse)
    )
    category_rows = reconcile.build_new_category_rows(
        names, warehouse, by_exact_name, max_ids[CATEGORIES]
    )
    _, new_models = run_concurrently(
        warehouse.spark,
        partial(warehouse.append, CATEGORIES, category_rows),
        partial(stage, reconcile.new_models(names, warehouse), "new-models"),
    )
    model_rows = stage(
        reconcile.model_members(new_models, warehouse, by_exact_name, max_ids[MODELS]),
        "model-members",
    )
    warehouse.append(MODELS, model_rows)
    return new_models.join(model_rows.select("model_key", "id"), "model_key", "left")


def read_loaded_facts(warehouse: Warehouse, *loads: Provenance) -> DataFrame:
    """Return the denormalised facts that the given loads appended through this ``warehouse`` instance."""
    facts = warehouse.appended_facts().filter(
        F.col("loaded_at").isin([load.load_time() for load in loads])
    )
    return denormalise_facts(
        StarSchemaView(
            warehouse.countries, warehouse.categories, warehouse.models, facts
        )
    )


def _open_index(warehouse: Warehouse) -> tuple[KeyIndex, dict[str, int]]:
    """Recover the warehouse before appending, and return the refreshed key index and the maximum id per table."""
    warehouse.recover()
    index = KeyIndex(warehouse).catch_up()
    return index, index.highest_ids()


def _stage_with_key(
    records: DataFrame, key_col: str, scratch: Scratch, warehouse: Warehouse
) -> tuple[DataFrame, JoinFn, KeyIndex, dict[str, int]]:
    """Return the staged, keyed records, a join strategy for their size, and a concurrent :func:`_open_index` result."""
    stage_records = partial(
        scratch.stage_counting,
        records.withColumn(key_col, _KEY_FUNCTIONS[key_col]()),
        "records",
        rows=F.lit(True),
    )
    (keyed, counts), index_and_max_ids = run_concurrently(
        warehouse.spark, stage_records, partial(_open_index, warehouse)
    )
    return keyed, choose_join_strategy(counts["rows"]), *index_and_max_ids


def _classify_legacy_lines(
    lines: DataFrame, warehouse: Warehouse, quarantine: QuarantineFn, scratch: Scratch
) -> _ClassifiedRecords:
    """Append new dimension rows and set each record's load status in the ``fate`` column."""
    normalised = legacy.normalise_lines(legacy.parse_lines(lines))
    normalised, join, index, max_ids = _stage_with_key(
        normalised, "loss_key", scratch, warehouse
    )
    records = legacy.usable(normalised)
    invalid_lines = legacy.get_invalid_lines(normalised)
    rows_added, existing_keys, _ = run_concurrently(
        warehouse.spark,
        lambda: _append_new_dimension_rows(
            records, warehouse, by_loose_name_and_bucket, max_ids, quarantine, scratch
        ),
        partial(scratch.stage, index.already_logged(records, "loss_key"), "known"),
        lambda: quarantine("rejected_lines", invalid_lines),
    )
    resolved = reconcile.with_foreign_keys(
        records, warehouse, by_loose_name_and_bucket, join
    )
    resolved = scratch.stage(
        resolved.withColumn("reason", legacy.reject_reason()), "placed"
    )
    flagged, _ = _stage_with_duplicate_flag(
        legacy.with_duplicate_flags(resolved, existing_keys, join),
        "loss_key",
        scratch,
        index,
    )

    is_logged, is_renamed_copy, is_repeated = map(
        F.col, ("is_logged", "is_renamed_copy", "is_repeated")
    )
    status = (
        F.when(F.isnotnull("reason"), "rejected")
        .when(is_logged | is_renamed_copy, "logged")
        .when(is_repeated, "repeated")
    )
    reason = F.coalesce(
        "reason", F.when(is_renamed_copy & ~is_logged & ~is_repeated, _ALREADY_LOGGED)
    )
    classified = flagged.withColumns(
        {"fate": status.otherwise("appended"), "reason": reason}
    )
    statuses = classified.select("file_name", "fate").union(
        invalid_lines.select("file_name", F.lit("unreadable"))
    )
    return _ClassifiedRecords(
        classified,
        _select_rejects(classified, records.columns),
        legacy.file_accounts(lines, statuses),
        rows_added,
        index,
    )


def _append_new_dimension_rows(
    records: DataFrame,
    warehouse: Warehouse,
    category_key_fn: CategoryKeyFn,
    max_ids: dict[str, int],
    quarantine: QuarantineFn,
    scratch: Scratch,
) -> dict[str, int]:
    """Append the records' new categories and then their accepted new models."""
    category_rows = reconcile.build_new_category_rows(
        records, warehouse, category_key_fn, max_ids[CATEGORIES]
    )
    categories_added, (new_models, counts) = run_concurrently(
        warehouse.spark,
        partial(warehouse.append, CATEGORIES, category_rows),
        partial(
            scratch.stage_counting,
            reconcile.new_models(records, warehouse),
            "models",
            accepted=F.col("accepted"),
        ),
    )

    def append_models() -> int:
        if not counts["accepted"]:
            return 0
        return warehouse.append(
            MODELS,
            reconcile.model_members(
                new_models, warehouse, category_key_fn, max_ids[MODELS]
            ),
        )

    rejected_models = new_models.filter(~F.col("accepted")).select(
        "model_key",
        "category",
        "model",
        "producer",
        "records",
        F.lit("unknown_producer").alias("reason"),
    )
    models_added, _ = run_concurrently(
        warehouse.spark,
        append_models,
        partial(quarantine, "rejected_models", rejected_models),
    )
    return {CATEGORIES: categories_added, MODELS: models_added}


def _select_rejects(records: DataFrame, columns: list[str]) -> DataFrame:
    return records.filter(F.isnotnull("reason")).select(*columns, "reason")


def _stage_with_duplicate_flag(
    records: DataFrame, key_col: str, scratch: Scratch, index: KeyIndex
) -> tuple[DataFrame, int]:
    """Stage resolved records with an ``is_renamed_copy`` flag, and count the unflagged ones with no reject ``reason``.

    A renamed copy is a duplicate already stored under the key its facts would get. Keys have no separators, so the
    model 'T-1 Ukraine' with no producer matches the stored 'T-1' from Ukraine. Its facts then have a different key from
    its source records, and every load would append them again. This is rare, so the index is only re-queried when it occurs.
    """
    is_valid = F.isnull("reason")
    stored_key = _KEY_FUNCTIONS[key_col]("stored_category", "stored_model")
    name_differs = (F.col("model") != F.col("stored_model")) | (
        F.col("category") != F.col("stored_category")
    )
    is_renamed = is_valid & name_differs & (F.col(key_col) != stored_key)
    records, counts = scratch.stage_counting(
        records, "unscreened", rows=F.lit(True), storable=is_valid, renamed=is_renamed
    )
    if not counts["renamed"]:
        return records.withColumn("is_renamed_copy", F.lit(False)), counts["storable"]
    existing_keys = index.already_logged(
        records.filter(is_renamed).withColumn(key_col, stored_key), key_col
    )
    existing_keys = existing_keys.toDF("stored_key").withColumn("found", F.lit(True))
    flagged = choose_join_strategy(counts["rows"])(
        records.withColumn("stored_key", F.coalesce(stored_key, key_col)),
        existing_keys,
        "stored_key",
    )
    flagged = flagged.select(
        *records.columns, F.isnotnull("found").alias("is_renamed_copy")
    )
    flagged, counts = scratch.stage_counting(
        flagged, "screened", storable=is_valid & ~F.col("is_renamed_copy")
    )
    return flagged, counts["storable"]
