"""Path checks on whatever Hadoop-compatible file system a path names."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def write_single_file(lines: DataFrame, path: str) -> None:
    """Write a one-column DataFrame as one text file at ``path``, partition after partition.

    The partitions are written side by side. Their files are then joined in order: by the file
    system itself where it can (as HDFS does, without moving data), otherwise by copying one after
    the other. An earlier file at ``path`` is replaced in one step, so readers see the old or the
    new one.
    """
    fs, target = _status(lines.sparkSession, path)
    context = lines.sparkSession.sparkContext
    jvm, conf = context._jvm, context._jsc.hadoopConfiguration()
    folder = f"{path}.parts-{uuid.uuid4().hex}"
    lines.write.text(folder)
    parts = [s.getPath() for s in fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{folder}/part-*")) if s.getLen()]
    parts.sort(key=lambda p: int(p.getName().split("-")[1]))
    joined = jvm.org.apache.hadoop.fs.Path(f"{folder}/joined")
    if parts and fs.hasPathCapability(parts[0], "fs.capability.paths.concat"):
        rest = context._gateway.new_array(jvm.org.apache.hadoop.fs.Path, len(parts) - 1)
        for i, part in enumerate(parts[1:]):
            rest[i] = part
        if len(rest):
            fs.concat(parts[0], rest)
        joined = parts[0]
    else:
        out = fs.create(joined)
        for part in parts:
            source = fs.open(part)
            jvm.org.apache.hadoop.io.IOUtils.copyBytes(source, out, conf, False)
            source.close()
        out.close()
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = context._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf)
    files.rename(files.makeQualified(joined), files.makeQualified(target), options)
    fs.delete(jvm.org.apache.hadoop.fs.Path(folder), True)  # made above


def numbered_folders(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """The numbers n for which ``path`` has a completely written folder ``<prefix><n>``, rising."""
    fs, pattern = _status(spark, f"{path}/{prefix}*/_SUCCESS")
    found = fs.globStatus(pattern) or []
    return sorted(int(s.getPath().getParent().getName().removeprefix(prefix)) for s in found)


def empty_files(spark: SparkSession, path: str) -> list[str]:
    """Files without content that ``path`` (a file, folder or glob) names, which Spark's readers skip."""
    fs, pattern = _status(spark, path)
    found = [f for s in fs.globStatus(pattern) or [] for f in (fs.listStatus(s.getPath()) if s.isDirectory() else [s])]
    return [f.getPath().toString() for f in found if not f.getLen() and f.isFile() and f.getPath().getName()[0] not in "._"]


def delete_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job wrote itself."""
    fs, folder = _status(spark, path)
    fs.delete(folder, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _status(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _status(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())
