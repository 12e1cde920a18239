"""A user-written source: Parquet row groups read in parallel, one per partition.

Shows the extension point for custom sources with the Python Data Source API:
``partitions()`` lists independent units of work on the driver (file and row
group numbers only, read from the footers), and ``read(partition)`` runs on
executors and yields Arrow batches.
"""

from __future__ import annotations

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition


def open_store(path: str):
    """(file system, path in it) of a local path or a URI of any store that pyarrow reaches."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(path.removeprefix("file:").replace("///", "/", 1) if path.startswith("file:") else path)


class RowGroupPartition(InputPartition):
    def __init__(self, path: str, row_group: int):
        super().__init__((path, row_group))
        self.path = path
        self.row_group = row_group


class RowGroupReader(DataSourceReader):
    def __init__(self, options: dict, schema):
        self.path = options["path"]
        self.columns = [f.name for f in schema.fields]

    def partitions(self):
        import pyarrow.parquet as pq
        from pyarrow import fs

        store, path = open_store(self.path)
        files = [path]
        if store.get_file_info(path).type == fs.FileType.Directory:
            found = store.get_file_info(fs.FileSelector(path, recursive=True))
            files = sorted(f.path for f in found if f.path.endswith(".parquet") and f.type == fs.FileType.File)
        return [RowGroupPartition(f, g) for f in files for g in range(pq.ParquetFile(f, filesystem=store).num_row_groups)]

    def read(self, partition: RowGroupPartition):
        import pyarrow.parquet as pq

        store, _ = open_store(self.path)
        table = pq.ParquetFile(partition.path, filesystem=store).read_row_group(partition.row_group, columns=self.columns)
        yield from table.to_batches()


class RowGroupSource(DataSource):
    """``spark.read.format("rowgroups").schema(s).load(path)``."""

    @classmethod
    def name(cls) -> str:
        return "rowgroups"

    def schema(self):
        raise ValueError("the rowgroups source needs an explicit schema")

    def reader(self, schema):
        return RowGroupReader(self.options, schema)
