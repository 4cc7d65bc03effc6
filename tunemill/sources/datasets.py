"""The seven raw datasets of the catalogue and their declared schemas.

Each is stored in a data directory as ``<name>.parquet``, either a single file or a directory.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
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

from tunemill.errors import SourceError
from tunemill.folder import Folder
from tunemill.sources.tables import FileSource

TEXT = StringType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()

# Metadata column with a row's unique position in its source. It defines which row comes first.
ROW_NO = "row_no"

BATCH_SIZE_SETTING = "spark.tunemill.stream.bytesPerBatch"
DEFAULT_BATCH_SIZE = 64 * 2**30


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Dataset:
    """A raw table that can be read from any data directory."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        """Return the dataset's path under ``data_dir``."""
        return f"{data_dir.rstrip('/')}/{self.name}.parquet"

    def source(self, spark: SparkSession, data_dir: str) -> FileSource:
        """Return the dataset as a source, which a job validates before it starts."""
        return FileSource(spark, self.path(data_dir))

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the dataset with its declared schema."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Stream the dataset's files as they arrive, in micro-batches of bounded size."""
        # A stream over a mistyped path would wait forever instead of failing.
        if not Folder(spark, data_dir).has(f"{self.name}.parquet"):
            raise SourceError(
                f"Cannot stream {self.name}: {self.path(data_dir)} is absent."
            )
        batch_size = spark.conf.get(BATCH_SIZE_SETTING, str(DEFAULT_BATCH_SIZE))
        reader = spark.readStream.schema(self.schema).option(
            "maxBytesPerTrigger", batch_size
        )
        # A file stream rejects the path of a single file, but accepts a glob that matches one.
        return reader.parquet(f"{data_dir.rstrip('/')}/{{{self.name}.parquet}}")


AUDIO_FEATURES = (
    "danceability",
    "energy",
    "loudness",
    "acousticness",
    "valence",
    "tempo",
)
MEASURES = ("popularity", "duration_ms", *AUDIO_FEATURES, "time_signature")

TRACK_FIELDS = schema_of(
    track_id=TEXT,
    artists=TEXT,
    album_name=TEXT,
    track_name=TEXT,
    popularity=BIGINT,
    duration_ms=BIGINT,
    explicit=BOOLEAN,
    **dict.fromkeys(AUDIO_FEATURES, DOUBLE),
    time_signature=BIGINT,
    track_genre=TEXT,
)
AWARD_FIELDS = schema_of(
    year=BIGINT,
    title=TEXT,
    published_at=TEXT,
    updated_at=TEXT,
    category=TEXT,
    nominee=TEXT,
    artist=TEXT,
    workers=TEXT,
    img=TEXT,
    winner=BOOLEAN,
)
ARTIST_FIELDS = schema_of(
    artist_id=TEXT,
    name=TEXT,
    sort_name=TEXT,
    type=TEXT,
    country=TEXT,
    begin_area=TEXT,
    begin_date=TEXT,
    end_date=TEXT,
    genres=TEXT,
    tags=TEXT,
    release_groups=TEXT,
    timestamp=TEXT,
)
CSV_RECORDS = schema_of(line_id=BIGINT, file_name=TEXT, line=TEXT)

_ROW_NO_FIELD = StructField(ROW_NO, BIGINT)
_RESPONSE_FIELDS = {
    "fetched_at": TimestampNTZType(),
    "status": IntegerType(),
    "body": TEXT,
}

TRACKS = Dataset("tracks", StructType([_ROW_NO_FIELD, *TRACK_FIELDS]))
TRACK_CSV = Dataset("track_csv", CSV_RECORDS)
AWARDS = Dataset("awards", AWARD_FIELDS)
AWARD_CSV = Dataset("award_csv", CSV_RECORDS)
ARTIST_EXTRACTS = Dataset(
    "artist_extracts", StructType([_ROW_NO_FIELD, *ARTIST_FIELDS])
)
ARTIST_PAGES = Dataset(
    "artist_pages",
    schema_of(page_id=BIGINT, run_id=BIGINT, page_offset=BIGINT, **_RESPONSE_FIELDS),
)
ARTIST_DETAILS = Dataset(
    "artist_details",
    schema_of(lookup_id=BIGINT, run_id=BIGINT, artist_id=TEXT, **_RESPONSE_FIELDS),
)
