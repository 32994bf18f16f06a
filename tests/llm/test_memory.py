import gc
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shoptally.llm.counting import Corpus
from shoptally.llm.frames import doc_id, to_utf8_bytes
from tests.llm.corpora import documents, generate_text


def get_resident_memory_mb() -> int:
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        >> 10
    )


def test_packed_blocks_are_written_without_parquet_compression(spark):
    docs_df = documents(spark, [(i, generate_text(i, 100)) for i in range(20)])
    files = Corpus(docs_df.select(doc_id(), to_utf8_bytes()))._blocks.inputFiles()
    row_groups = [
        group
        for file in files
        for group in pq.read_metadata(file).to_dict()["row_groups"]
    ]
    codecs = {
        column["compression"] for group in row_groups for column in group["columns"]
    }
    assert codecs == {"UNCOMPRESSED"}
