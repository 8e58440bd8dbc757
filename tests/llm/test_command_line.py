from matchlake.cli import main
from matchlake.llm.__main__ import TOPICS
from tests.support import read_table


def test_text_job_writes_result(spark, corpus_dir, tmp_path):
    main(
        ["conversation_windows", "--input", corpus_dir, "--result", f"{tmp_path}/out"],
        TOPICS,
    )
    n_new_turns = (
        spark.read.parquet(f"{tmp_path}/out").groupBy().sum("n_new").first()[0]
    )
    assert n_new_turns == len(read_table(corpus_dir, "conversations"))
