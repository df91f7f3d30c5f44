"""Thin access to the Hadoop FileSystem of a path, through the Spark session.

Using Hadoop's API rather than ``os`` and ``shutil`` keeps publishing working on
HDFS and object stores (``s3a://``, ``abfss://``, ``gs://``) as well as local disk.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopPaths:
    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._gateway = spark.sparkContext._gateway
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def list_names(self, folder: str) -> list[str]:
        return [status.getPath().getName() for status in self._fs(folder).listStatus(self._path(folder))]

    def replace(self, source: str, target: str) -> None:
        """Put the file ``source`` in the place of ``target``, replacing an existing one in one step.

        Uses ``FileContext.rename`` with ``OVERWRITE``, which is atomic on HDFS.
        File systems without a ``FileContext`` binding, mostly object stores,
        get a copy under the target's name and keep ``source``.
        """
        jvm = self._jvm
        try:
            context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._path(target).toUri(), self._conf)
        except Exception:
            self.copy_onto(source, target)
            return
        options = self._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
        options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        context.rename(self._path(source), self._path(target), options)

    def copy_onto(self, source: str, target: str) -> None:
        """Write the content of the file ``source`` to ``target``; object stores show it once it is complete."""
        copied = self._jvm.org.apache.hadoop.fs.FileUtil.copy(
            self._fs(source), self._path(source), self._fs(target), self._path(target), False, True, self._conf
        )
        if not copied:
            raise OSError(f"could not copy {source} onto {target}")

    def delete(self, path: str, recursive: bool = False) -> bool:
        return bool(self._fs(path).delete(self._path(path), recursive))

    def drop_checksum(self, path: str) -> None:
        """Remove the checksum sidecar a local checksummed file system keeps beside ``path``."""
        fs = self._fs(path)
        checksummed = self._jvm.java.lang.Class.forName("org.apache.hadoop.fs.ChecksumFileSystem")
        if checksummed.isInstance(fs):
            fs.getRawFileSystem().delete(fs.getChecksumFile(self._path(path)), False)
