"""Download missing posters, into a table of files or into a shared cache folder.

The fetch list is spread over a fixed number of partitions, which caps how
many downloads run at once.  Each task downloads its files one by one with a
timeout, writes each to a temporary name and renames it into place only when
the download completed, so a retried task or a failed download never leaves
a half-written or empty poster behind.  Every file gets a status row.
"""

from __future__ import annotations

import os
import re
import urllib.request
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ..sources.tables import POSTER_FILES_SCHEMA

FETCH_STATUS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("n_bytes", T.LongType()),
    T.StructField("error", T.StringType()),
])


def _mounted_dir(folder: str) -> str:
    """The folder as a path of the file system that all executors mount."""
    if folder.startswith("file:"):
        return "/" + folder[len("file:"):].lstrip("/")
    if "://" in folder or re.match(r"[a-z][a-z0-9+.-]*:/", folder):
        raise ValueError(f"posters can only be saved to a mounted folder, not to {folder}")
    return folder


def _target(folder: str, name: str) -> str:
    """Where file ``name`` belongs; names that lead out of the folder are refused."""
    if not name or os.path.isabs(name) or ".." in name.split("/"):
        raise ValueError(f"not a file name: {name!r}")
    return os.path.join(folder, name)


def _download(url: str, target: str, timeout: float) -> int:
    os.makedirs(os.path.dirname(target) or ".", exist_ok=True)
    partial = f"{target}.{uuid.uuid4().hex}.part"
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response, open(partial, "wb") as out:
            size = 0
            while True:
                block = response.read(1 << 16)
                if not block:
                    break
                out.write(block)
                size += len(block)
        if size == 0:
            raise OSError("empty response")
        os.replace(partial, target)
        return size
    finally:
        if os.path.exists(partial):
            os.remove(partial)


DOWNLOADED = T.StructType([*FETCH_STATUS.fields, *(f for f in POSTER_FILES_SCHEMA.fields)])


def _file_url(url: str, name: str) -> str:
    """The URL with its file name, which is given as plain text, escaped."""
    return url[:len(url) - len(name)] + quote(name) if url.endswith(name) else url


def download_files(to_fetch: DataFrame, parallelism: int = 8, timeout: float = 10.0) -> DataFrame:
    """Status columns and, if the download succeeded, the columns of a cache listing.

    The bytes are returned as rows, so Spark can write them to whatever storage it uses.  At most
    ``parallelism`` downloads run at once, and a failed one is reported, not raised.
    """
    names = [f.name for f in DOWNLOADED.fields]

    def fetch(name: str, url: str) -> tuple:
        try:
            with urllib.request.urlopen(_file_url(url, name), timeout=timeout) as response:
                content = response.read()
            if not content:
                raise OSError("empty response")
            return (name, url, "ok", len(content), None, url, pd.Timestamp.now("UTC"), len(content), content)
        except Exception as exc:
            return (name, url, "failed", 0, f"{type(exc).__name__}: {exc}", None, None, None, None)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 64):  # few files are held at once
                part = batch.iloc[start:start + 64]
                rows = pd.DataFrame([fetch(*x) for x in zip(part["file_name"], part["url"])], columns=names)
                yield rows.astype({"length": "Int64"})

    return to_fetch.repartition(parallelism, "file_name").mapInPandas(run, DOWNLOADED)


def fetch_posters(to_fetch: DataFrame, cache_dir: str, parallelism: int = 8,
                  timeout: float = 10.0) -> DataFrame:
    """(file_name, url, status, n_bytes, error): download each listed file into ``cache_dir``.

    ``cache_dir`` must be a folder every executor can write (a mounted shared
    file system); status is 'ok' or 'failed'.
    """
    folder = _mounted_dir(cache_dir.rstrip("/"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for name, url in zip(batch["file_name"], batch["url"]):
                try:
                    size = _download(url, _target(folder, name), timeout)
                    rows.append((name, url, "ok", size, None))
                except Exception as exc:
                    rows.append((name, url, "failed", 0, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(rows, columns=[f.name for f in FETCH_STATUS.fields])

    return to_fetch.repartition(parallelism, "file_name").mapInPandas(run, FETCH_STATUS)
