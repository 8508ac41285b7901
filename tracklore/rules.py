"""Business rules for the music data: thresholds, placeholders and lookup lists."""

from math import inf
from typing import NamedTuple


class Bin(NamedTuple):
    """A labelled value range from ``low`` to ``high``."""

    label: str
    low: float
    high: float
    includes_high: bool = True


class BinScheme(NamedTuple):
    """Bins evaluated in order, with a fallback label for values that match none of them."""

    bands: tuple[Bin, ...]
    otherwise: str


# Label thresholds. The published labels depend on the gaps between bins: a valence of 0.305
# matches no bin and therefore falls back to "Upbeat".
DURATION_BINS = BinScheme(
    (Bin("Short", -inf, 150_000, includes_high=False), Bin("Medium", 150_000, 300_000)),
    "Long",
)
POPULARITY_BINS = BinScheme(
    (Bin("Niche", -inf, 30), Bin("Moderate", 31, 70)), "Popular"
)
MOOD_BINS = BinScheme(
    (Bin("Melancholic", -inf, 0.3), Bin("Neutral", 0.31, 0.6)), "Upbeat"
)
LIVENESS_THRESHOLD = 0.8
HIT_POPULARITY_THRESHOLD = 90

# Placeholder values. Downstream consumers of the published tables depend on the exact spelling.
OTHER_GENRE = "Other"
NO_AWARD = "No Aplicable"
COMPILATION_CREDIT = "(Various Artists)"
COMPILATION_ARTIST = "Various Artists"

# Names that CSV tools give to a leading index column without a header.
INDEX_COLUMNS = ("Unnamed: 0", "_c0", "")

# Catalog column groups.
SONG_KEY = ("track_name", "artists")
CORE_ATTRIBUTES = (
    *SONG_KEY,
    "danceability",
    "energy",
    "explicit",
    "popularity",
    "track_genre",
)
AUDIO_FEATURES = (
    "danceability",
    "energy",
    "acousticness",
    "instrumentalness",
    "valence",
    "tempo",
)
AUDIO_MEASURES = (
    "danceability",
    "energy",
    "loudness",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
)

# CSV values parsed as null when they match the entire field.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Roles that identify the artist in award credits, in priority order.
ARTIST_ROLES = (
    "artist",
    "artists",
    "composer",
    "conductor",
    "conductor/soloist",
    "choir director",
    "chorus master",
    "graphic designer",
    "soloist",
    "soloists",
    "ensembles",
)

# The four major award categories, in display order.
NEW_ARTIST_CATEGORY = "Best New Artist"
MAJOR_CATEGORIES = (
    "Record Of The Year",
    "Album Of The Year",
    "Song Of The Year",
    NEW_ARTIST_CATEGORY,
)

# Genre categories that the dashboard shows by name.
DASHBOARD_GENRES = ("Pop", "Electronic/Dance", "Rock/Metal", "Global Sounds")

# Default award categories in which uncredited nominations are dropped.
EXCLUDED_CATEGORIES = (
    "Best Classical Performance - Instrumental Soloist Or Soloists (With Or Without Orchestra)",
    "Best Classical Performance - Vocal Soloist",
    "Best Classical Performance - Vocal Soloist (With Or Without Orchestra)",
    "Best Classical Vocal Performance",
    "Best Classical Vocal Soloist",
    "Best Classical Vocal Soloist Performance",
    "Best New Classical Artist",
    "Best Performance - Instrumental Soloist Or Soloists (With Or Without Orchestra)",
    "Best Small Ensemble Performance (With Or Without Conductor)",
    "Most Promising New Classical Recording Artist",
)

# Default mapping from each broad category to its genres.
GENRE_CATEGORIES = {
    "Rock/Metal": (
        "alt-rock",
        "alternative",
        "black-metal",
        "death-metal",
        "emo",
        "goth",
        "grindcore",
        "grunge",
        "hard-rock",
        "hardcore",
        "heavy-metal",
        "indie",
        "industrial",
        "j-rock",
        "metal",
        "metalcore",
        "psych-rock",
        "punk",
        "punk-rock",
        "rock",
        "rock-n-roll",
        "rockabilly",
    ),
    "Pop": (
        "cantopop",
        "indie-pop",
        "j-idol",
        "j-pop",
        "k-pop",
        "mandopop",
        "pop",
        "pop-film",
        "power-pop",
        "synth-pop",
    ),
    "Electronic/Dance": (
        "breakbeat",
        "chicago-house",
        "club",
        "dance",
        "deep-house",
        "detroit-techno",
        "drum-and-bass",
        "dub",
        "dubstep",
        "edm",
        "electro",
        "electronic",
        "garage",
        "hardstyle",
        "house",
        "idm",
        "j-dance",
        "minimal-techno",
        "progressive-house",
        "techno",
        "trance",
        "trip-hop",
    ),
    "Urban": ("dancehall", "hip-hop", "r-n-b", "reggae", "reggaeton"),
    "Latin": (
        "brazil",
        "latin",
        "latino",
        "mpb",
        "pagode",
        "salsa",
        "samba",
        "sertanejo",
        "spanish",
    ),
    "Global Sounds": (
        "afrobeat",
        "british",
        "french",
        "german",
        "indian",
        "iranian",
        "malay",
        "swedish",
        "tango",
        "turkish",
    ),
    "Jazz/Soul/Funk": (
        "bluegrass",
        "blues",
        "disco",
        "funk",
        "gospel",
        "groove",
        "jazz",
        "ska",
        "soul",
    ),
    "Thematic": (
        "anime",
        "children",
        "comedy",
        "disney",
        "forro",
        "kids",
        "party",
        "romance",
        "show-tunes",
    ),
    "Instrumental/Ambient": (
        "acoustic",
        "ambient",
        "chill",
        "classical",
        "guitar",
        "new-age",
        "opera",
        "piano",
        "sleep",
        "study",
        "world-music",
    ),
    "Folk/Country": ("country", "folk", "honky-tonk", "singer-songwriter"),
    "MoodBased": ("happy", "sad"),
}
