"""Every field of the feed's documents, whatever its name.

The extractors know the fields that the tables have columns for. Here each attribute
and each element's own text becomes a row, so that fields the feed adds later are
stored from their first day and can be noticed.
"""

from __future__ import annotations

from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.plans.store import TableStore

FIELDS, FIELD_SCHEMA = "feed_fields", "doc_id BIGINT, endpoint STRING, element_no INT, path STRING, value STRING"
PATHS, PATH_SCHEMA = "feed_paths", "endpoint STRING, path STRING"

XML_SPACE = " \t\r\n"


def fields_of(body: str) -> list[tuple[int, str, str]]:
    """(element number, path, value) of each attribute and of each element whose own text isn't blank.

    Elements are numbered from 0 in the order of their start tags.
    """
    found, texts, open_elements = [], [], []

    def start(name, attributes):
        path = f"{open_elements[-1][1] if open_elements else ''}/{name}"
        found.extend((len(texts), f"{path}/@{key}", value) for key, value in attributes.items())
        open_elements.append((len(texts), path))
        texts.append([])

    def end(_):
        number, path = open_elements.pop()
        text = "".join(texts[number]).strip(XML_SPACE)
        texts[number] = None
        if text:
            found.append((number, path, text))

    parser = expat.ParserCreate()
    parser.StartElementHandler, parser.EndElementHandler = start, end
    parser.CharacterDataHandler = lambda text: texts[open_elements[-1][0]].append(text)
    parser.Parse(body.lstrip(), True)
    return found


def extract_fields(docs: DataFrame) -> DataFrame:
    """One row per field of well-formed documents (doc_id, endpoint, body)."""
    def parse(batches):
        for batch in batches:
            for doc_id, endpoint, body in zip(*(batch[c].to_pylist() for c in ("doc_id", "endpoint", "body")), strict=True):
                found = fields_of(body)
                if found:
                    number, path, value = zip(*found, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([doc_id] * len(found), pa.int64()), pa.array([endpoint] * len(found), pa.string()),
                         pa.array(number, pa.int32()), pa.array(path, pa.string()), pa.array(value, pa.string())],
                        names=["doc_id", "endpoint", "element_no", "path", "value"])

    return docs.select("doc_id", "endpoint", "body").mapInArrow(parse, FIELD_SCHEMA)


def load_all_fields(store: TableStore, landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Store the fields of documents that aren't stored yet.

    Returns all fields of ``landed``, and the paths (endpoint, path) that no earlier
    run has stored. A run that stopped half-way reports its paths when it is repeated.
    """
    new = landed
    if store.exists(FIELDS):
        new = landed.join(store.read(FIELDS, FIELD_SCHEMA).select("doc_id").distinct(), "doc_id", "left_anti")
    store.append(FIELDS, extract_fields(new))
    stored = store.read(FIELDS, FIELD_SCHEMA)
    paths = stored.select("endpoint", "path").distinct()
    if store.exists(PATHS):
        paths = paths.join(store.read(PATHS, PATH_SCHEMA), ["endpoint", "path"], "left_anti")
    before = store.last_segment(PATHS)
    store.append(PATHS, paths)
    added = store.spark.read.schema(PATH_SCHEMA).parquet(store.segment_path(PATHS, before + 1))
    return stored.join(landed.select("doc_id"), "doc_id", "left_semi"), added
