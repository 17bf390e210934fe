"""File-system helpers over Hadoop's FileSystem API.

They work on any file system the cluster mounts (HDFS, object stores, local
paths), because they go through the session's Hadoop configuration.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


class Fs:
    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs_path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return bool(fs.exists(p))

    def is_dir(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())

    def write_text(self, path: str, text: str) -> None:
        fs, p = self._fs_path(path)
        out = fs.create(p, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str:
        fs, p = self._fs_path(path)
        stream = fs.open(p)
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def list_dirs(self, path: str) -> list[str]:
        """Names of the sub-folders of ``path`` (empty when it does not exist)."""
        fs, p = self._fs_path(path)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())

    def list_files(self, path: str) -> list[str]:
        """Names of the files of ``path`` (empty when it does not exist)."""
        fs, p = self._fs_path(path)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile())

    def mkdirs(self, path: str) -> None:
        fs, p = self._fs_path(path)
        fs.mkdirs(p)

    def write_once(self, path: str, text: str) -> None:
        """Writes a file that readers see whole or not at all; fails if it is there already."""
        draft = f"{path}.{uuid.uuid4().hex[:12]}"
        self.write_text(draft, text)
        fs, p = self._fs_path(path)
        if fs.exists(p) or not fs.rename(self._fs_path(draft)[1], p):
            raise FileExistsError(f"{path} was written by another job")

    def remove_file(self, path: str) -> None:
        fs, p = self._fs_path(path)
        fs.delete(p, False)


def shared_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run, under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory).  When neither is set, a local-mode session (such as a test)
    gets a temporary folder registered as its checkpoint directory; any other
    session fails, because a machine-local folder is not shared by executors.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder, or pass state= to the job")
        base = tempfile.mkdtemp(prefix="acctmend-")
        sc.setCheckpointDir(base)
    return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
