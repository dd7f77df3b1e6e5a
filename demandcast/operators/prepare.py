"""Model input: feature arrays, min-max scaling, splits and one-step sequences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.config import FEATURES, LABEL, PANEL_KEYS, TEST_FILES, TRAIN_FILES


def assemble(panel: DataFrame, features: tuple[str, ...] = FEATURES, label: str = LABEL) -> DataFrame:
    """Panel keys, ``features`` (array<double> in model order) and ``label`` (double).

    Ids and year_week are used as plain numbers; category ids above 2^53 become
    the nearest double.
    """
    return panel.select(
        *PANEL_KEYS,
        F.array(*[F.col(c).cast("double") for c in features]).alias("features"),
        F.col(label).cast("double").alias("label"),
    )


def scaler_stats(model_input: DataFrame, features: tuple[str, ...] = FEATURES, label: str = LABEL) -> DataFrame:
    """Minimum and maximum of every feature and of the label, one row per term.

    One aggregation pass; the 14-row result is the scaler's whole state.
    """
    aggs = []
    for i in range(len(features)):
        x = F.col("features")[i]
        aggs += [F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    aggs += [F.min("label").alias("lo_label"), F.max("label").alias("hi_label")]
    wide = model_input.agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("term"),
            F.lit("feature").alias("role"),
            F.lit(i).cast("int").alias("position"),
            F.col(f"lo{i}").cast("double").alias("lo"),
            F.col(f"hi{i}").cast("double").alias("hi"),
        )
        for i, name in enumerate(features)
    ]
    rows.append(
        F.struct(
            F.lit(label).alias("term"),
            F.lit("label").alias("role"),
            F.lit(None).cast("int").alias("position"),
            F.col("lo_label").cast("double").alias("lo"),
            F.col("hi_label").cast("double").alias("hi"),
        )
    )
    return wide.select(F.explode(F.array(*rows)).alias("s")).select("s.*")


def span(lo: Column, hi: Column) -> Column:
    """hi - lo, or 1 when hi == lo, so constant values scale to 0."""
    return F.when(hi == lo, F.lit(1.0)).otherwise(hi - lo)


def scaler_arrays(stats: DataFrame) -> DataFrame:
    """Collapse the scaler table into one row of position-ordered arrays (bounded by the feature count)."""
    feats = stats.where(F.col("role") == "feature")
    lab = stats.where(F.col("role") == "label")
    f = feats.agg(F.sort_array(F.collect_list(F.struct("position", "lo", "hi"))).alias("_s")).select(
        F.transform("_s", lambda s: s["lo"]).alias("_lo"),
        F.transform("_s", lambda s: s["hi"]).alias("_hi"),
    )
    lb = lab.select(F.col("lo").alias("_label_lo"), F.col("hi").alias("_label_hi"))
    return f.crossJoin(lb)


def scale(model_input: DataFrame, stats: DataFrame) -> DataFrame:
    """Map every feature and the label to (x - lo) / (hi - lo); no clipping."""
    arrays = F.broadcast(scaler_arrays(stats))
    joined = model_input.crossJoin(arrays)
    scaled = F.transform(
        "features", lambda x, i: (x - F.col("_lo")[i]) / span(F.col("_lo")[i], F.col("_hi")[i])
    )
    lab = (F.col("label") - F.col("_label_lo")) / span(F.col("_label_lo"), F.col("_label_hi"))
    keep = [c for c in model_input.columns if c not in ("features", "label")]
    return joined.select(*keep, scaled.alias("features"), lab.alias("label"))


def unscale(value: str | Column, lo: Column, hi: Column) -> Column:
    """Return a scaled value to original units: value * (hi - lo) + lo."""
    v = F.col(value) if isinstance(value, str) else value
    return v * span(lo, hi) + lo


def key_hash_fraction(keys: list[str], seed: int = 42) -> Column:
    """A number in [0, 1) fixed by the key values and the seed alone.

    Built from the first 32 bits of an MD5 of the key text; prices enter as
    whole cents so the text does not depend on float formatting; a price
    without such a number (NaN, or beyond a bigint) is left out.
    """
    parts = [F.lit(str(seed))]
    for k in keys:
        c = F.col(k)
        if k == "price":
            c = F.round(c * 100).try_cast("bigint")
        parts.append(c.cast("string"))
    digest = F.md5(F.concat_ws("|", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(float(2**32))


def random_split(df: DataFrame, keys: list[str] = list(PANEL_KEYS), test: float = 0.1, seed: int = 42) -> DataFrame:
    """Add ``is_test``: about ``test`` of rows, chosen by a seeded hash of the key.

    Membership does not depend on partitioning or row order, and adding rows
    never moves existing ones.
    """
    return df.withColumn("is_test", key_hash_fraction(keys, seed) < test)


def fold_of(keys: list[str] = list(PANEL_KEYS), folds: int = 5, seed: int = 42) -> Column:
    """Cross-validation fold 0..folds-1 from an independent seeded key hash."""
    return F.floor(key_hash_fraction(keys, seed + 1) * folds).cast("int")


def time_split(events: DataFrame, train_files=TRAIN_FILES, test_files=TEST_FILES) -> DataFrame:
    """Add ``split``: train for the training months' files, test for the later ones (by file, not time)."""
    f = F.col("src_file")
    return events.withColumn(
        "split", F.when(f.isin(*train_files), F.lit("train")).when(f.isin(*test_files), F.lit("test"))
    )


def to_sequences(scaled: DataFrame) -> DataFrame:
    """Wrap each row's features as a sequence of one time step (shape 1 x 13)."""
    keep = [c for c in scaled.columns if c not in ("features", "label")]
    return scaled.select(*keep, F.array(F.col("features")).alias("sequence"), "label")
