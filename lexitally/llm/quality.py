"""Document quality: text statistics scored by an additive model that is trained on labelled rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.llm.additive_model import AdditiveModel
from lexitally.llm.page_text import STOP_WORDS
from lexitally.llm.sampling import sampled
from lexitally.llm.words import Words, runs

#: Labelled rows that the model is fitted on, at most.
TRAINING_ROWS = 20_000

_BYTES = np.arange(256)
_KINDS = {
    "upper-case letters": (_BYTES >= 65) & (_BYTES <= 90),
    "digits": (_BYTES >= 48) & (_BYTES <= 57),
    "signs": ((_BYTES > 32) & (_BYTES < 48)) | ((_BYTES > 57) & (_BYTES < 65)) | ((_BYTES > 90) & (_BYTES < 97))
    | ((_BYTES > 122) & (_BYTES < 127)),
    "exclamation marks": _BYTES == 33,
    "full stops and commas": (_BYTES == 44) | (_BYTES == 46),
    "line ends": _BYTES == 10,
    "bytes beyond ASCII": _BYTES > 127,
}


def _per_text(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive edges."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return sums[edges[1:]] - sums[edges[:-1]]


def features(texts: list[bytes | None]) -> np.ndarray:
    """One row of statistics per text; a null or empty text gives zeros."""
    if not texts:
        return np.zeros((0, len(_KINDS) + 7))
    words = Words(texts)
    data = np.frombuffer(words.buffer, np.uint8)
    size = np.maximum(1, np.diff(words.offsets) - 1)
    count = np.diff(words.first)
    some = np.maximum(1, count)
    columns = [np.log1p(count), (_per_text(words.ends - words.starts, words.first)) / some]
    columns += [_per_text(kind[data], words.offsets) / size for kind in _KINDS.values()]
    lower = Words([text and text.lower() for text in texts])
    common = np.sort(Words([word.encode() for word in STOP_WORDS]).hashes)
    place = np.minimum(np.searchsorted(common, lower.hashes), len(common) - 1)
    columns.append(_per_text(common[place] == lower.hashes, lower.first) / some)
    triples = runs(lower.hashes, 3)
    distinct, top, repeated, longest = [], [], [], []
    for first, last in zip(lower.first[:-1], lower.first[1:]):
        _, counts = np.unique(lower.hashes[first:last], return_counts=True)
        three = triples[first : max(first, last - 2)]
        distinct.append(len(counts) / max(1, last - first))
        top.append(counts.max(initial=0) / max(1, last - first))
        repeated.append(1 - len(np.unique(three)) / max(1, len(three)) if len(three) else 0)
        longest.append((lower.ends[first:last] - lower.starts[first:last]).max(initial=0))
    return np.stack([*columns, distinct, top, repeated, np.log1p(longest)], axis=1).astype(float)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> AdditiveModel:
    """Fit a model on at most ``TRAINING_ROWS`` labelled documents; rows without a label are not used.

    Only their statistics, about 2 MB, reach the driver.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                some = batch.slice(start, 1000)
                rows = pa.array(list(features(some.column("text").to_pylist())), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([rows, some.column("label")], ["x", "label"])

    known = labels.select(id_col, F.col(label_col).cast("int").alias("label")).where("label is not null")
    texts = docs.select(id_col, F.col(text_col).cast("binary").alias("text"))
    rows = sampled(texts, known, TRAINING_ROWS, id_col).select("text", "label")
    found = rows.mapInArrow(measure, "x array<double>, label int").toPandas()
    x = np.array(found["x"].tolist(), float).reshape(len(found), -1) if len(found) else features([])
    order = np.lexsort([*x.T, found["label"]])  # the same model whatever order rows arrive in
    return AdditiveModel().fit(x[order], found["label"].to_numpy(float)[order])


def score_quality(docs: DataFrame, model: AdditiveModel, text_col: str = "text", name: str = "score") -> DataFrame:
    """Add ``name``, the likelihood of good quality (0 to 1), to every row.

    Only the text is looked at. A null text is scored as an empty one; a
    column called ``name`` is replaced.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, scores = batch.column(text_col), [np.zeros(0)]
            for start in range(0, len(texts), 1000):
                some = texts.slice(start, 1000).cast(pa.binary()).to_pylist()
                scores.append(model.scores(features(some)))
            yield batch.append_column(name, pa.array(np.concatenate(scores), pa.float64()))

    docs = docs.drop(name)
    return docs.mapInArrow(score, docs.select("*").schema.add(name, "double"))
