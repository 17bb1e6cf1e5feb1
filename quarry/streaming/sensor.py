"""Water-sensor records: decode, quarantine, impute, filter and encode.

The same column expressions serve batch and streaming DataFrames; every step is
stateless, so a micro-batch plan is a projection and a filter over the source
with no shuffle.  Imputed values are keyed draws (``uniform_draw``) and thus
identical on re-evaluation, replay and restart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.hashing import uniform_draw
from quarry.functions.numeric import decimal_text, decimal_value, is_blank
from quarry.sources.tables import SENSOR_FIELDS

# Imputation range [lo, hi] of each sensor field.
RANGES: dict[str, tuple[float, float]] = {
    "ph": (0, 14), "Hardness": (100, 300), "Solids": (10000, 30000), "Chloramines": (2, 10),
    "Sulfate": (200, 400), "Conductivity": (200, 600), "Organic_carbon": (10, 20),
    "Trihalomethanes": (30, 100), "Turbidity": (2, 5), "Potability": (0, 1),
}
IMPUTE_SEED = "0"
ACID_LIMIT = 7.0
MEASUREMENT = "water_samples"
# A sensor field whose value is a JSON number: name, colon, number.
_BARE_NUMBER = (f'"({"|".join(SENSOR_FIELDS)})"' + r"([ \t\n\r]*:[ \t\n\r]*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)"
                r"(?=[ \t\n\r]*[,}])")
_PARSED = "array<struct<" + ", ".join(f"{f}: string" for f in [*SENSOR_FIELDS, "end"]) + ">>"


def _text() -> Column:
    return F.col("value").cast("string")


def with_decoded(records: DataFrame) -> DataFrame:
    """Add ``_bad`` (null when the value decodes to one JSON object, else
    'empty' or 'malformed') and the ten fields as text.  Bare numbers are quoted before
    parsing, so they keep all their digits.

    The parser stops after the first complete value, so the value is parsed as the first
    of two array elements.  The second holds the value's own digest, which is in its place
    only if exactly one value stood before it.  ``inline`` keeps the parse in a step of
    its own: later uses of the fields read its result and don't parse again."""
    text, digest = _text(), F.md5(F.col("value"))
    exact = F.regexp_replace(text, _BARE_NUMBER, r'"$1"$2"$3"')
    both = F.concat(F.lit("["), exact, F.lit(',{"end":"'), digest, F.lit('"}]'))
    parsed = records.withColumn("_parsed", F.from_json(both, _PARSED, {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}))
    ended = F.coalesce(F.get("_parsed", F.lit(1))["end"] == digest, F.lit(False))
    bad = (F.when(F.col("value").isNull() | (F.length(F.col("value")) == 0), F.lit("empty"))
            .when(~F.is_valid_utf8(text) | ~text.rlike(r"^[ \t\n\r]*\{") | ~ended, F.lit("malformed")))
    fields = [F.get("_parsed", F.lit(0))[f].alias(f) for f in SENSOR_FIELDS]
    return parsed.select(*records.columns, F.inline(F.array(F.struct(bad.alias("_bad"), *fields))))


def decode(records: DataFrame) -> DataFrame:
    """Records that hold one JSON object, with the ten fields as text."""
    return (with_decoded(records).where(F.col("_bad").isNull())
            .select("topic", "partition", "offset", "timestamp", *SENSOR_FIELDS))


def quarantine(records: DataFrame) -> DataFrame:
    """Records that cannot be decoded, with the reason and the raw text
    (invalid UTF-8 replaced by U+FFFD)."""
    return (with_decoded(records).where(F.col("_bad").isNotNull())
            .select("topic", "partition", "offset", F.col("_bad").alias("reason"),
                    F.make_valid_utf8(_text()).alias("raw")))


def impute(df: DataFrame, key: Column, seed: str = IMPUTE_SEED) -> DataFrame:
    """Replace null or blank fields by lo + u(key + ':' + field, seed) (hi - lo),
    as decimal text rounded to 14 places; other values pass unchanged."""
    filled = {}
    for f, (lo, hi) in RANGES.items():
        draw = uniform_draw(F.concat(key.cast("string"), F.lit(f":{f}")), seed)
        value = F.lit(float(lo)) + draw * F.lit(float(hi - lo))
        filled[f] = F.when(is_blank(F.col(f)), decimal_text(value, 14)).otherwise(F.col(f))
    return df.withColumns(filled)


def topic_key() -> Column:
    """Imputation key of a topic record: partition:offset."""
    return F.concat(F.col("partition").cast("string"), F.lit(":"), F.col("offset").cast("string"))


def is_acidic(ph: Column, limit: float = ACID_LIMIT) -> Column:
    """The text, trimmed, is a finite decimal number strictly below ``limit``."""
    v = decimal_value(ph)
    return v.isNotNull() & (v < limit)


def typed_readings(df: DataFrame) -> DataFrame:
    """Each field as a double when its trimmed text is a finite decimal number."""
    return df.withColumns({f: decimal_value(F.col(f)) for f in SENSOR_FIELDS})


def encode(df: DataFrame, blank_nulls: bool = False) -> Column:
    """JSON object of the ten fields as strings (nulls as '' when asked)."""
    fields = [(F.coalesce(F.col(f), F.lit("")) if blank_nulls else F.col(f)).alias(f)
              for f in SENSOR_FIELDS]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def clean_records(records: DataFrame, seed: str = IMPUTE_SEED) -> DataFrame:
    """Decode, impute, keep acidic samples; one row per kept record with its
    coordinates, timestamp, the ten cleaned fields and the JSON value."""
    cleaned = impute(decode(records), topic_key(), seed).where(is_acidic(F.col("ph")))
    return cleaned.withColumn("json", encode(cleaned))


def water_data_id() -> Column:
    """Stable item key of a record: partition-offset."""
    return F.concat(F.col("partition").cast("string"), F.lit("-"), F.col("offset").cast("string"))


def points(clean: DataFrame) -> DataFrame:
    """Time-series points: measurement, source time and a map of the numeric fields."""
    entries = F.array(*[F.struct(F.lit(f).alias("k"), decimal_value(F.col(f)).alias("v"))
                        for f in SENSOR_FIELDS])
    kept = F.filter(entries, lambda e: e["v"].isNotNull())
    return clean.select("partition", "offset", F.lit(MEASUREMENT).alias("measurement"),
                        F.col("timestamp").alias("time"),
                        F.map_from_entries(kept).alias("fields"))


def line_text() -> Column:
    """Line-protocol text of a point: measurement, fields in sensor order and the time
    in nanoseconds since the epoch."""
    parts = [F.when(F.col("fields")[f].isNotNull(),
                    F.concat(F.lit(f + "="), F.col("fields")[f].cast("string")))
             for f in SENSOR_FIELDS]
    nanos = (F.unix_micros(F.col("time")) * F.lit(1000)).cast("string")
    return F.concat(F.col("measurement"), F.lit(" "), F.concat_ws(",", *parts), F.lit(" "), nanos)


def line_protocol(pts: DataFrame) -> DataFrame:
    """Each point's coordinates and line-protocol text."""
    return pts.select("partition", "offset", line_text().alias("line"))
