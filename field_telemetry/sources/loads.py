"""Tables made of loads, each of which becomes visible as a whole.

A load writes its files into a folder of its own. Publishing adds the
folder's name to the list of loads, by renaming one small file, which
happens or doesn't. Readers look only into listed folders. So whatever a
stopped job leaves behind is never read, and running the job again gives
what an undisturbed run would have given.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from field_telemetry.sources.layers import is_stored


class LoadTable:
    """The loads published below one folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self.fs = spark._jvm.org.apache.hadoop.fs
        self.conf = spark._jsc.hadoopConfiguration()

    def _latest(self) -> tuple[int, list[str]]:
        folder = self.fs.Path(f"{self.path}/versions")
        if not is_stored(self.spark, f"{self.path}/versions"):
            return 0, []
        system = folder.getFileSystem(self.conf)
        names = [status.getPath().getName() for status in system.listStatus(folder)]
        newest = max((int(name) for name in names if name.isdigit()), default=0)
        if not newest:
            return 0, []
        stream = system.open(self.fs.Path(f"{self.path}/versions/{newest}"))
        try:
            return newest, self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").split()
        finally:
            stream.close()

    def new_folder(self) -> str:
        """Where the next load writes its files."""
        return f"{self.path}/loads/{uuid.uuid4().hex}"

    def folders(self, part: str) -> list[str]:
        """The folder named ``part`` of every published load."""
        return [f"{self.path}/loads/{name}/{part}" for name in self._latest()[1]]

    def publish(self, folder: str) -> None:
        """Adds a load. Raises an error if another job has published one in the meantime."""
        version, names = self._latest()
        draft = self.fs.Path(f"{self.path}/versions/draft-{uuid.uuid4().hex}")
        stream = draft.getFileSystem(self.conf).create(draft, False)
        stream.write(bytearray("\n".join([*names, folder.rsplit("/", 1)[1]]), "utf-8"))
        stream.close()
        context = self.fs.FileContext.getFileContext(draft.toUri(), self.conf)
        keep = self.spark.sparkContext._gateway.new_array(self.fs.Options.Rename, 0)  # never replaces a version
        context.rename(draft, self.fs.Path(f"{self.path}/versions/{version + 1}"), keep)
