"""Schemas of the library's source and published tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_LONG = LongType()
_DOUBLE = DoubleType()
_FLAG, _TIME = BooleanType(), TimestampNTZType()


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_CATALOG_COLUMNS = {
    "track_id": _TEXT,
    "artists": _TEXT,
    "album_name": _TEXT,
    "track_name": _TEXT,
    "popularity": _LONG,
    "duration_ms": _LONG,
    "explicit": _FLAG,
    "danceability": _DOUBLE,
    "energy": _DOUBLE,
    "key": _LONG,
    "loudness": _DOUBLE,
    "mode": _LONG,
    "speechiness": _DOUBLE,
    "acousticness": _DOUBLE,
    "instrumentalness": _DOUBLE,
    "liveness": _DOUBLE,
    "valence": _DOUBLE,
    "tempo": _DOUBLE,
    "time_signature": _LONG,
    "track_genre": _TEXT,
}

CATALOG = _table(**_CATALOG_COLUMNS)

# The *_row columns hold a row's position in its source. "First" always means the lowest position.
TRACKS = _table(track_row=_LONG, **_CATALOG_COLUMNS)

TRACK_UPDATES = _table(
    update_id=_LONG,
    changed_at=_TIME,
    received_at=_TIME,
    removed=_FLAG,
    **_CATALOG_COLUMNS
)

CSV_LINES = _table(line_id=_LONG, file_name=_TEXT, line_text=_TEXT)

PLAIN_AWARDS = _table(
    year=_LONG,
    title=_TEXT,
    published_at=_TEXT,
    updated_at=_TEXT,
    category=_TEXT,
    nominee=_TEXT,
    artist=_TEXT,
    workers=_TEXT,
    img=_TEXT,
    winner=_FLAG,
)

AWARDS = StructType([StructField("award_row", _LONG), *PLAIN_AWARDS])

# Columns of the cleaned nominations that the merge requires.
MERGED_NOMINATIONS = _table(
    award_row=_LONG, nominee=_TEXT, title=_TEXT, category=_TEXT, is_nominated=_FLAG
)

PROFILES = _table(
    artist_id=_TEXT, artist_name=_TEXT, followers=_LONG, popularity=_LONG, genres=_TEXT
)

STORED_PROFILES = StructType([StructField("profile_row", _LONG), *PROFILES])

FOLLOWERS = _table(artist_name=_TEXT, followers=_LONG)

CALLS = _table(
    call_id=_LONG,
    called_at=_TIME,
    requested_ids=ArrayType(_TEXT),
    http_status=IntegerType(),
    retry_after=_TEXT,
    body=_TEXT,
)

GENRE_MAP = _table(track_genre=_TEXT, genre_category=_TEXT)

CATEGORY_LIST = _table(category=_TEXT)

MERGED = _table(
    record_id=_LONG,
    track_id=_TEXT,
    artists=_TEXT,
    album_name=_TEXT,
    track_name=_TEXT,
    popularity=_LONG,
    explicit=_FLAG,
    danceability=_DOUBLE,
    energy=_DOUBLE,
    genre_category=_TEXT,
    duration_minutes=_LONG,
    duration_label=_TEXT,
    popularity_tier=_TEXT,
    inferred_mood=_TEXT,
    likely_live=_FLAG,
    title=_TEXT,
    category=_TEXT,
    is_nominated=_FLAG,
    followers=_LONG,
)

# Element schema of the response array for each lookup service endpoint.
RESPONSE_ENTRIES = {
    "tracks": _table(artists=ArrayType(_table(id=_TEXT))),
    "artists": _table(
        id=_TEXT,
        name=_TEXT,
        followers=_table(total=_LONG),
        popularity=_LONG,
        genres=ArrayType(_TEXT),
    ),
}

SOURCE_TABLES = {
    "tracks_raw": TRACKS,
    "track_csv": CSV_LINES,
    "track_updates": TRACK_UPDATES,
    "awards_raw": AWARDS,
    "artists_raw": STORED_PROFILES,
    "track_responses": CALLS,
    "artist_responses": CALLS,
    "genre_map": GENRE_MAP,
    "excluded_categories": CATEGORY_LIST,
}
