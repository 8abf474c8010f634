"""Indexing documents in a search index.

A document has an id derived from its key (series and time), so indexing the
same rows again overwrites the same documents instead of adding copies. The
body is a JSON object of strings; numbers are written in Spark's shortest
round-trip form, so a reader parses back exactly the double that was written.

Two transports: an Elasticsearch-compatible ``_bulk`` endpoint over HTTP,
called once per partition from the executors (a retried task re-sends the
same ids, which is harmless), or a folder store (see
:mod:`marketbars.sinks.stores`).
"""

from __future__ import annotations

import json
import urllib.request
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.sinks.stores import append_segment, read_store


def document_id(*parts: Column | str) -> Column:
    """A stable document id: the key parts joined by ``|``, hashed to hex."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.sha2(F.concat_ws("|", *[c.cast("string") for c in cols]), 256)


def documents(df: DataFrame, index: Column | str, id_parts: Sequence[str], fields: dict[str, Column],
              keep: Sequence[str] = ()) -> DataFrame:
    """``(index, doc_id, source)`` with ``source`` a JSON object of strings, and the columns ``keep``."""
    idx = F.lit(index) if isinstance(index, str) else index
    body = F.to_json(F.struct(*[c.cast("string").alias(name) for name, c in fields.items()]))
    return df.select(idx.alias("index"), document_id(*id_parts).alias("doc_id"), body.alias("source"), *keep)


def check_answer(answer: dict) -> None:
    """Raise on any failed item of a bulk answer.

    A version conflict (409) is none: the index already holds a newer document.
    """
    failed = [
        result for item in answer.get("items", []) for result in item.values()
        if result.get("status", 200) >= 300 and result["status"] != 409
    ]
    if failed or (answer.get("errors") and not answer.get("items")):
        raise RuntimeError(f"the index refused {len(failed) or 'some'} documents, first: {failed[:1]}")


def _bulk_post(url: str, rows: Iterable, version: str | None = None, batch: int = 1000,
               timeout: float = 60.0) -> None:
    lines: list[str] = []

    def flush():
        if not lines:
            return
        payload = ("\n".join(lines) + "\n").encode("utf-8")
        req = urllib.request.Request(
            url.rstrip("/") + "/_bulk", data=payload, headers={"Content-Type": "application/x-ndjson"}
        )
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            answer = json.loads(resp.read().decode("utf-8"))
        check_answer(answer)
        lines.clear()

    for row in rows:
        action = {"_index": row["index"], "_id": row["doc_id"]}
        if version and row[version] is not None:
            action.update(version=int(row[version]), version_type="external_gte")
        lines.append(json.dumps({"index": action}))
        lines.append(row["source"])
        if len(lines) >= 2 * batch:
            flush()
    flush()


def index_documents(
    docs: DataFrame,
    url: str | None = None,
    folder: str | None = None,
    segment_id: str | None = None,
    version: str | None = None,
) -> None:
    """Write ``(index, doc_id, source)`` documents to a search service or a folder.

    With ``version`` (a column of increasing numbers, such as a broker time),
    the service keeps the document with the greatest version, so documents
    delivered out of order cannot overwrite a newer one.
    """
    if url:
        docs.foreachPartition(lambda rows: _bulk_post(url, rows, version))
    elif folder:
        append_segment(docs, folder, segment_id)
    else:
        raise ValueError("give an index URL or a folder")


def read_index(spark: SparkSession, folder: str, version: list[str] | None = None) -> DataFrame:
    """The current documents of a folder index: one per ``(index, doc_id)``."""
    return read_store(spark, folder, ["index", "doc_id"], version)
