"""Workers run the operators without a copy of the package, and get texts in small batches."""

import os
import subprocess
import sys
from pathlib import Path

import pyarrow as pa

from livearrivals.llm.columns import BATCH_ROWS, small_batches

SCRIPT = """
import os, sys
sys.path.insert(0, sys.argv[1])  # the driver alone finds the package
from pyspark.sql import SparkSession
from livearrivals.llm import decontaminate, token_counts, token_files, token_links, toxicity, word_bpe

spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.checkpoint.dir", os.path.join(os.getcwd(), "shared")).getOrCreate())
try:
    spark.range(1).mapInArrow(lambda batches: (__import__("livearrivals") and b for b in batches), "id long").collect()
    sys.exit("workers found the package")
except Exception as error:
    assert "No module named" in str(error), error
folder = os.environ["TOKENIZER_DIR"]
path = lambda name: os.path.join(folder, name)
words = "one two three four five six seven eight nine ten. Eleven twelve thirteen fourteen fifteen."
docs = spark.createDataFrame([(1, words), (2, "nothing of it")], "doc_id long, text string")
items = decontaminate.benchmark_items(spark.createDataFrame([(1, words)], "item_id long, text string"))
assert sorted(len(row["held"]) for row in decontaminate.find_items(docs, items).collect()) == [0, 1]
assert token_counts.section_tokens(docs, path("byte_bpe_50k.tiktoken")).count() == 2
assert word_bpe.decode(word_bpe.encode(docs, path("word_bpe_49k.json")), path("word_bpe_49k.json")).where("size(tokens) > 0").count() == 2
model = toxicity.trained([(b"you awful fool", 1), (b"a kind and calm day", 0)] * 4)
assert toxicity.score(docs, model).count() == 2
token_files.write_tokens(docs, path("byte_bpe_50k.json"), os.path.join(os.getcwd(), "files"))
assert token_files.token_places(spark, os.path.join(os.getcwd(), "files")).count() == 2
assert token_links.token_links(docs, path("byte_bpe_50k.json"), path("piece_bpe_32k.model")).count() == 2
print("all ran")
"""


def test_operators_run_where_workers_lack_the_package(tmp_path):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"} | {"PYSPARK_PYTHON": sys.executable}
    root = str(Path(__file__).resolve().parents[2])
    done = subprocess.run([sys.executable, "-c", SCRIPT, root], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    said = [line for line in done.stderr.splitlines() if not line.lstrip().startswith("at ")]
    assert "all ran" in done.stdout, "\n".join([done.stdout, *said[-40:]])


def test_small_batches_reach_the_workers(spark):
    before = spark.conf.get(BATCH_ROWS)
    with small_batches(spark, 7):
        sizes = spark.range(0, 40, 1, 1).mapInArrow(lambda batches: (pa.record_batch({"n": [b.num_rows]}) for b in batches), "n long").collect()
    assert max(r["n"] for r in sizes) <= 7 and sum(r["n"] for r in sizes) == 40
    assert spark.conf.get(BATCH_ROWS) == before
