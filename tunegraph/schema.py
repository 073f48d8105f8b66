"""Typed schemas of the inputs and the property-graph layout, kept as data.

The graph has five node labels and eight edge tables.  An edge table is
identified by its (source label, relationship type, target label) triple:
two types (SIMILAR_TO, HAS_TAG) occur in two tables each, so the type alone
is not an identity.  Loaders, exports and summaries iterate over these
descriptions instead of hard-coding one code path per table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# ---------------------------------------------------------------------------
# Input tables
# ---------------------------------------------------------------------------

TRACK_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("song_id", T.StringType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("artist_mbid", T.StringType()),
        T.StructField("artist_7did", T.IntegerType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("danceability", T.DoubleType()),
        T.StructField("duration", T.DoubleType()),
        T.StructField("energy", T.DoubleType()),
        T.StructField("loudness", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("release", T.StringType()),
        T.StructField("similar_artists", T.ArrayType(T.StringType())),
        T.StructField("artist_terms", T.ArrayType(T.StringType())),
        T.StructField("artist_terms_freq", T.ArrayType(T.DoubleType())),
        T.StructField("artist_terms_weight", T.ArrayType(T.DoubleType())),
        T.StructField("file_mtime", T.TimestampType()),
    ]
)

ANNOTATIONS_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("artist", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("similars", T.ArrayType(T.ArrayType(T.StringType()))),
        T.StructField("tags", T.ArrayType(T.ArrayType(T.StringType()))),
        T.StructField("file_mtime", T.TimestampType()),
    ]
)

MISMATCH_LOG_SCHEMA = T.StructType([T.StructField("line", T.StringType())])

SIMILAR_PAIR = T.StructType(
    [T.StructField("track_id", T.StringType()), T.StructField("score", T.DoubleType())]
)
TAG_PAIR = T.StructType(
    [T.StructField("tag", T.StringType()), T.StructField("weight", T.DoubleType())]
)

# ---------------------------------------------------------------------------
# Graph layout
# ---------------------------------------------------------------------------


@dataclass(frozen=True)
class NodeTable:
    """One node label: its staging table and its loaded (graph) form."""

    name: str  # staging table name
    label: str
    staging: tuple[tuple[str, T.DataType], ...]  # staging columns, in order
    graph_columns: tuple[str, ...]  # loaded column names, same order
    key: str  # staging column that is the bulk node key
    short_name: str
    plain_header: str
    typed_header: str

    @property
    def staging_columns(self) -> list[str]:
        return [c for c, _ in self.staging]

    @property
    def graph_key(self) -> str:
        return self.graph_columns[self.staging_columns.index(self.key)]

    @property
    def key_type(self) -> T.DataType:
        return dict(self.staging)[self.key]

    def staging_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t) for c, t in self.staging])

    def graph_schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(g, t) for g, (_, t) in zip(self.graph_columns, self.staging)]
        )


@dataclass(frozen=True)
class EdgeTable:
    """One edge table: a (source label, type, target label) triple."""

    name: str  # staging table name
    src_label: str
    rel_type: str
    dst_label: str
    src_type: T.DataType
    dst_type: T.DataType
    properties: tuple[tuple[str, T.DataType], ...]
    short_name: str
    plain_header: str
    typed_header: str

    @property
    def columns(self) -> list[str]:
        return ["src", "dst"] + [c for c, _ in self.properties]

    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField("src", self.src_type), T.StructField("dst", self.dst_type)]
            + [T.StructField(c, t) for c, t in self.properties]
        )


S, I, D = T.StringType(), T.IntegerType(), T.DoubleType()

# The five node tables: staging columns, loaded names, key, and the file
# names and CSV headers that graph-database loaders expect for them.
ARTISTS = NodeTable(
    "nodes_artists", "ARTIST",
    (("artist_id", S), ("artist_mbid", S), ("artist_7did", I), ("artist_name", S)),
    ("id", "idmb", "id7d", "name"), "artist_id",
    "artist", "artist_id,artist_mbid,artist_7did,artist_name", "id:ID(artist),idmb,id7d,name",
)
SONGS = NodeTable(
    "nodes_songs", "SONG",
    (("song_id", S), ("track_id", S), ("title", S), ("danceability", D),
     ("duration", D), ("energy", D), ("loudness", D)),
    ("songid", "trackid", "title", "danceability", "duration", "energy", "loudness"),
    "track_id",
    "song", "song_id,track_id,song_name,danceability,duration,energy,loudness",
    "songid,trackid:ID(song),title,danceability:FLOAT,duration:FLOAT,energy:FLOAT,loudness:FLOAT",
)
ALBUMS = NodeTable(
    "nodes_albums", "ALBUM", (("album_name", S),), ("name",), "album_name",
    "album", "album_name", "name:ID(album)",
)
YEARS = NodeTable(
    "nodes_years", "YEAR", (("year", I),), ("year",), "year",
    "year", "year", "year:ID(year)",
)
TAGS = NodeTable(
    "nodes_tags", "TAG", (("tag", S),), ("tag",), "tag",
    "tag", "tag_name", "tag:ID(tag)",
)

NODE_TABLES: tuple[NodeTable, ...] = (ARTISTS, SONGS, ALBUMS, YEARS, TAGS)
NODES_BY_LABEL = {n.label: n for n in NODE_TABLES}

# The eight edge tables, in staging order, with their property columns,
# file names and CSV headers.
SIMILAR_ARTISTS = EdgeTable(
    "rel_similar_artists", "ARTIST", "SIMILAR_TO", "ARTIST", S, S, (),
    "sim-a", "from_artist,to_artist", ":START_ID(artist),:END_ID(artist)",
)
PERFORMS = EdgeTable(
    "rel_performs", "ARTIST", "PERFORMS", "SONG", S, S, (),
    "perf", "artist_id,song_id", ":START_ID(artist),:END_ID(song)",
)
ARTIST_HAS_ALBUM = EdgeTable(
    "rel_artist_has_album", "ARTIST", "HAS_ALBUM", "ALBUM", S, S, (),
    "has-album", "artist_id,album_name", ":START_ID(artist),:END_ID(album)",
)
ARTIST_HAS_TAG = EdgeTable(
    "rel_artist_has_tag", "ARTIST", "HAS_TAG", "TAG", S, S, (("frq", D), ("weight", D)),
    "a-has-tag", "artist_id,tag_name,tag_frq,tag_w",
    ":START_ID(artist),:END_ID(tag),frq:FLOAT,weight:FLOAT",
)
SONG_IN_ALBUM = EdgeTable(
    "rel_song_in_album", "SONG", "IN_ALBUM", "ALBUM", S, S, (),
    "in-album", "song_id,album_name", ":START_ID(song),:END_ID(album)",
)
SIMILAR_SONGS = EdgeTable(
    "rel_similar_songs", "SONG", "SIMILAR_TO", "SONG", S, S, (("weight", D),),
    "sim-s", "from_track,to_track,sim_measure", ":START_ID(song),:END_ID(song),weight:FLOAT",
)
SONG_HAS_TAG = EdgeTable(
    "rel_song_has_tag", "SONG", "HAS_TAG", "TAG", S, S, (("weight", D),),
    "s-has-tag", "track_id,tag_name,tag_w", ":START_ID(song),:END_ID(tag),weight:FLOAT",
)
SONG_YEAR = EdgeTable(
    "rel_song_year", "SONG", "RELEASED_ON", "YEAR", S, I, (),
    "release", "song_id,year", ":START_ID(song),:END_ID(year)",
)

EDGE_TABLES: tuple[EdgeTable, ...] = (
    SIMILAR_ARTISTS, PERFORMS, ARTIST_HAS_ALBUM, ARTIST_HAS_TAG,
    SONG_IN_ALBUM, SIMILAR_SONGS, SONG_HAS_TAG, SONG_YEAR,
)
EDGES_BY_NAME = {e.name: e for e in EDGE_TABLES}
NODES_BY_NAME = {n.name: n for n in NODE_TABLES}

STAGING_ORDER: tuple[str, ...] = tuple(n.name for n in NODE_TABLES) + tuple(
    e.name for e in EDGE_TABLES
)
