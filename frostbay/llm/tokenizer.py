"""A tokenizer file of either supported format, on its way to the tasks."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from pathlib import Path

from frostbay.llm.json_model import JsonTokenizerModel, load_json_model
from frostbay.llm.piece_model import PieceModel, load_piece_model

Model = JsonTokenizerModel | PieceModel

_LOADERS = {".json": load_json_model, ".model": load_piece_model}


def make_model_loader(file: str | Path) -> Callable[[], Model]:
    """A function that gives the model. It carries the file's content, so workers need no copy."""
    file = Path(file)
    if file.suffix not in _LOADERS:
        raise ValueError(
            f"{file.name} is neither a .json tokenizer nor a SentencePiece .model"
        )
    return partial(_LOADERS[file.suffix], file.read_bytes())
