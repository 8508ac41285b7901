"""Labels and unit conversions derived from a track's numeric features."""

from pyspark.sql import Column
from pyspark.sql.functions import floor, when

from tracklore import rules
from tracklore.functions.text import as_column


def bucket_label(value: Column | str, bin_scheme: rules.BinScheme) -> Column:
    """Return the label of the first bin containing the value, or null if the value is null."""
    value = as_column(value)
    label = when(value.isNull(), None)
    for bucket in bin_scheme.bands:
        within_upper_bound = (
            value <= bucket.high if bucket.includes_high else value < bucket.high
        )
        label = label.when((value >= bucket.low) & within_upper_bound, bucket.label)
    return label.otherwise(bin_scheme.otherwise)


def duration_minutes(duration_ms: Column | str) -> Column:
    """Convert milliseconds to whole minutes, rounding down."""
    return floor(as_column(duration_ms) / 60_000)


def duration_seconds(duration_ms: Column | str) -> Column:
    """Convert milliseconds to fractional seconds."""
    return as_column(duration_ms) / 1000


def duration_label(duration_ms: Column | str) -> Column:
    """Bin duration into ``Short``, ``Medium`` or ``Long``."""
    return bucket_label(duration_ms, rules.DURATION_BINS)


def popularity_tier(popularity: Column | str) -> Column:
    """Bin popularity into ``Niche``, ``Moderate`` or ``Popular``."""
    return bucket_label(popularity, rules.POPULARITY_BINS)


def inferred_mood(valence: Column | str) -> Column:
    """Bin valence into ``Melancholic``, ``Neutral`` or ``Upbeat``."""
    return bucket_label(valence, rules.MOOD_BINS)


def likely_live(liveness: Column | str) -> Column:
    """Flag tracks whose liveness exceeds the threshold as likely live recordings."""
    return as_column(liveness) > rules.LIVENESS_THRESHOLD
