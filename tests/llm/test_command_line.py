import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tablecast.llm.__main__ import JOBS, main
from tablecast.llm.queries import tokenizer_file
from tests.llm.support import generate_text


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_writes_one_row_for_single_row_input(spark, tmp_path, job):
    text = generate_text(1, 20)
    source = tmp_path / "input.parquet"
    row = {
        "doc_id": 1,
        "text": text,
        "lang": "en",
        "source": "web",
        "quality": 1,
        "html": f"<article>{text}",
    }
    pq.write_table(
        pa.Table.from_pylist([row | {"vec_id": 1, "embedding": [1.0, 2.0]}]), source
    )
    options = {
        "labels": source,
        "ledger": tmp_path / "ledger",
        "weights": '{"web": 1}',
        "tokenizer": tokenizer_file(),
    }
    job_args = [
        f"--{option}={options[option]}" for option in JOBS[job] if option in options
    ]
    main(
        [
            job.__name__.replace("_", "-"),
            f"--input={source}",
            f"--output={tmp_path}/output",
            *job_args,
        ]
    )
    assert len(pq.read_table(tmp_path / "output")) == 1
