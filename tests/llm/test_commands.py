"""Tests that the corpus CLI commands read from and write to the given paths."""

from __future__ import annotations

import pytest

from chatterlens.cli import main
from chatterlens.llm import commands
from chatterlens.llm.token_files import read_token_files
from chatterlens.llm.vocabularies import tokenizer_file
from chatterlens.plans.catalog import public_functions
from tests.llm.samples import documents


def run_command(command: str, *flags: str, **options: object) -> None:
    option_args = [
        f"--{name.replace('_', '-')}={value}" for name, value in options.items()
    ]
    main([command, *flags, *option_args], commands)


@pytest.mark.parametrize("name", public_functions(commands))
def test_every_command_has_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        run_command(name.replace("_", "-"), "--help")
    assert "--output" in capsys.readouterr().out


def test_encode_and_pack_tokens_match_for_same_vocabulary(spark, tmp_path):
    corpus_path, encoded_path, packed_path = (
        str(tmp_path / name) for name in ("corpus", "ids", "packed ids")
    )
    documents(spark, ["It's a test.\n"]).write.parquet(corpus_path)
    ranks_path, tokenizer_path = (
        tokenizer_file(f"byte_bpe_50k.{ext}") for ext in ("tiktoken", "json")
    )
    run_command("encode", documents=corpus_path, ranks=ranks_path, output=encoded_path)
    run_command(
        "pack-tokens",
        documents=corpus_path,
        tokenizer=tokenizer_path,
        end_id=50_256,
        output=packed_path,
    )
    token_ids = spark.read.parquet(encoded_path).first().token_ids
    assert len(token_ids) == 6 and read_token_files(spark, packed_path).collect() == [
        (0, 0, [*token_ids, 50_256])
    ]
