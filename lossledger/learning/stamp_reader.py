"""Learn the stamp font from manually verified dates and use it to read stamps of any colour.

Each verified date labels its stamp's ten cells assuming day-first format. Most stamps use that
format, so majority voting recovers the true glyphs despite noise and stamps in other formats.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossledger.functions.columns import bind_once
from lossledger.functions.dates import DateWindow
from lossledger.imaging.stamps import extract_stamp_bitmasks
from lossledger.learning.classifier import NUM_FOLDS, assign_fold
from lossledger.operators.images import measure_pictures

# Accepted date formats for the decoded text. All separators are learned as a dot.
DATE_FORMATS = ("dd.MM.yyyy", "yyyy.MM.dd", "MM.dd.yyyy")
# Minimum votes to keep a bitmask, as a fraction of the votes for its character's most frequent bitmask.
MIN_SUPPORT = 0.05
# Maximum Hamming distance, in pixels, for a cell to match a learned glyph.
MAX_PIXEL_ERRORS = 2


def extract_glyph_bitmasks(
    pictures_df: DataFrame, passthrough_cols: Sequence[str] = ("url",)
) -> DataFrame:
    """Compute the ten cell bitmasks (``shapes``) and the ``digest`` of each decodable image."""
    return measure_pictures(
        pictures_df,
        lambda picture: [extract_stamp_bitmasks(picture)],
        ["shapes array<int>"],
        passthrough_cols,
    )


def build_stamp_examples(pictures_df: DataFrame, seed: int) -> DataFrame:
    """Return each decodable image's bitmasks and ``checked_date``. Duplicate images share a fold."""
    bitmasks_df = extract_glyph_bitmasks(pictures_df, ("url", "checked_date"))
    return bitmasks_df.select(
        "url", "checked_date", "shapes", assign_fold("digest", seed)
    )


def count_votes(examples_df: DataFrame) -> DataFrame:
    """Count ``votes`` per fold, shape and character. Shapes have only 15 bits, which bounds the output size."""
    character = F.substr(
        F.date_format("checked_date", DATE_FORMATS[0]), F.col("cell") + 1, F.lit(1)
    )
    return (
        examples_df.filter(F.col("checked_date").isNotNull())
        .select("fold", "checked_date", F.posexplode("shapes").alias("cell", "shape"))
        .filter(F.col("shape") != 0)
        .groupBy("fold", "shape", character.alias("character"))
        .agg(F.count("*").alias("votes"))
    )


def fit_font(votes_df: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Fit a ``font`` array of glyphs by majority vote, returning one row overall or one per ``per`` group."""
    max_votes = F.max("votes").over(Window.partitionBy(*per, "character"))
    return (
        votes_df.groupBy(*per, "shape", "character")
        .agg(F.sum("votes").alias("votes"))
        .groupBy(*per, "shape")
        .agg(F.max(F.struct("votes", "character")).alias("winner"))
        .select(*per, "shape", "winner.*")
        .withColumn("commonest", max_votes)
        .filter(F.col("votes") >= MIN_SUPPORT * F.col("commonest"))
        .groupBy(*per)
        .agg(
            F.sort_array(F.collect_list(F.struct("character", "shape", "votes"))).alias(
                "font"
            )
        )
    )


def predict_out_of_fold(
    examples_df: DataFrame, votes_df: DataFrame, window: DateWindow
) -> DataFrame:
    """Add each example's ``predicted_date``, decoded with a font fitted on the other folds."""
    other_folds = F.array_remove(
        F.sequence(F.lit(0), F.lit(NUM_FOLDS - 1)), F.col("fold")
    )
    fonts_df = fit_font(
        votes_df.withColumn("fold", F.explode(other_folds)), per=["fold"]
    )
    return examples_df.join(F.broadcast(fonts_df), "fold", "left").select(
        *examples_df.columns, _read(F.col("font"), window)
    )


def predict_stamp_dates(
    font_df: DataFrame, pictures_df: DataFrame, window: DateWindow
) -> DataFrame:
    """Score new images with a saved :func:`fit_font` result, returning ``url`` and ``predicted_date``."""
    with_font_df = extract_glyph_bitmasks(pictures_df).withColumn(
        "font", font_df.select("font").scalar()
    )
    return with_font_df.select("url", _read(F.col("font"), window))


def _read(font: Column, window: DateWindow) -> Column:
    def match_character(bitmask: Column) -> Column:
        candidates = F.transform(
            font,
            lambda glyph: F.struct(
                F.bit_count(bitmask.bitwiseXOR(glyph["shape"])).alias("smudge"),
                (-glyph["votes"]).alias("rarity"),
                glyph["character"].alias("character"),
            ),
        )
        return F.array_min(
            F.filter(
                candidates, lambda candidate: candidate["smudge"] <= MAX_PIXEL_ERRORS
            )
        )["character"]

    def parse_first_valid_date(text: Column) -> Column:
        parsed_dates = (
            F.when(text.rlike(_date_format_to_regex(fmt)), F.try_to_date(text, fmt))
            for fmt in DATE_FORMATS
        )
        return F.coalesce(*map(window.keep, parsed_dates))

    return bind_once(
        F.array_join(F.transform("shapes", match_character), "", "?"),
        parse_first_valid_date,
    ).alias("predicted_date")


def _date_format_to_regex(date_format: str) -> str:
    return (
        "^"
        + "".join("[0-9]" if char.isalpha() else r"\." for char in date_format)
        + "$"
    )
