"""Extract the main text of web pages with a conditional random field over their leaf blocks."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from gridomen.errors import InputError
from gridomen.llm.blocks import Page
from gridomen.llm.crf import ChainModel
from gridomen.llm.runtime import map_texts, text_bytes


@dataclass(frozen=True)
class MainTextModel:
    """Classifies each block of a page as main text or boilerplate, using neighbouring blocks as context."""

    chain_model: ChainModel

    @classmethod
    def train(cls, labelled_pages: DataFrame, max_pages: int = 2000) -> "MainTextModel":
        """Train on the ``max_pages`` distinct pages with the smallest ``html`` hashes.

        In a labelled page, the ``data-main`` attribute marks each element that holds main text, and
        ``data-main="false"`` excludes a nested element. The sample is parsed on the executors and
        the model is fitted on the driver. Raises ``InputError`` if the sample has no main text.
        """
        pages = labelled_pages.select(text_bytes("html").alias("html")).distinct()
        sequence_col = map_texts(
            labelled_pages.sparkSession,
            _extract_labelled_sequences,
            "struct<features: array<array<string>>, labels: array<boolean>>",
            col("html"),
        )
        sample = (
            pages.orderBy(xxhash64("html"))
            .limit(max_pages)
            .select(sequence_col.alias("page"))
        )
        sequences = sample.select("page.*").toArrow().to_pydict()
        labels = [label for page_labels in sequences["labels"] for label in page_labels]
        if not any(labels):
            raise InputError(
                "no labelled page marks any text with the attribute data-main"
            )
        return cls(ChainModel.fit(sequences["features"], labels))

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add a ``text`` column with the main blocks of the full ``html``, space-separated in page order.

        Character references are decoded and whitespace within a block is collapsed to one space. A
        page that is null or has no main block yields an empty string. Rows are processed independently.
        """
        return pages.withColumn(
            "text",
            map_texts(
                pages.sparkSession, self._main_texts, "string", text_bytes("html")
            ),
        )

    def _main_texts(self, htmls: pa.Array) -> pa.Array:
        pages = _parse_pages(htmls)
        labels = iter(
            self.chain_model.decode([page.features() for page in pages]).tolist()
        )
        return pa.array(
            [
                " ".join([block.text for block in page.blocks if next(labels)])
                for page in pages
            ]
        )


def _parse_pages(htmls: pa.Array) -> list[Page]:
    return [Page(html.decode("utf-8-sig", "replace")) for html in htmls.to_pylist()]


def _extract_labelled_sequences(htmls: pa.Array) -> pa.StructArray:
    pages = _parse_pages(htmls)
    features = pa.array(
        [page.features() for page in pages], pa.list_(pa.list_(pa.string()))
    )
    labels = pa.array(
        [[block.element.is_main for block in page.blocks] for page in pages],
        pa.list_(pa.bool_()),
    )
    return pa.record_batch({"features": features, "labels": labels}).to_struct_array()
