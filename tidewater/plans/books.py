"""Book records: concatenated JSON files to typed rows, and the type-tagged CSV
export and its reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import new_output_dir, read_table, spread
from tidewater.sources import books as src


# Files passed to a Python worker at once. By Spark's default it would hold up to 64 MB of them, several times over.
FILES_PER_BATCH = 32


def stored_in_small_batches(frame: DataFrame) -> DataFrame:
    """``frame`` as a checkpoint, made with few book files at a time in each Python worker."""
    conf, setting = frame.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = conf.get(setting)
    conf.set(setting, str(FILES_PER_BATCH))
    try:
        return frame.checkpoint()
    finally:
        conf.set(setting, before)


def books_from_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed books with file_name and ordinal, cut-off report)."""
    pieces = src.split_book_files(files)
    return src.parse_books(pieces), src.cut_off_files(pieces)


def from_json_files_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed books from ``book_files``; writes the report of files cut off mid-object."""
    out_dir = out_dir or new_output_dir(spark, "books_from_json_files")
    pieces = stored_in_small_batches(src.split_book_files(spread(read_table(spark, data_dir, "book_files"))))
    src.cut_off_files(pieces).write.parquet(f"{out_dir}/cut_off_files")
    return src.parse_books(pieces).select("file_name", "ordinal", *src.BOOK_COLUMNS)


def keyed_table_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one row per book id: its last record by file name and place in the file, whole,
    so that a member absent there is null. Records without an id are written beside the
    table as a report."""
    out_dir = out_dir or new_output_dir(spark, "books_keyed_table")
    books = from_json_files_job(spark, data_dir, f"{out_dir}/read").checkpoint()
    books.where("id is null").write.parquet(f"{out_dir}/without_id")
    last = F.max_by(F.struct(*books.columns), F.struct("file_name", "ordinal")).alias("book")
    (books.where("id is not null").groupBy(F.col("id").alias("key")).agg(last)
     .select("book.id", *[f"book.{c}" for c in books.columns if c != "id"]).write.parquet(f"{out_dir}/books"))
    return spark.read.parquet(f"{out_dir}/books")


def typed_csv_export_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the books as a type-tagged CSV export; return the cell texts."""
    out_dir = out_dir or new_output_dir(spark, "books_typed_csv_export")
    books, _ = books_from_files(spread(read_table(spark, data_dir, "book_files")))
    cells = stored_in_small_batches(src.export_cells(books))
    src.write_typed_csv(cells, out_dir)
    return cells


def typed_csv_read_job(spark: SparkSession, csv_path: str) -> DataFrame:
    return src.read_typed_csv(spark, csv_path)
