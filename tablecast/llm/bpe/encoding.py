"""A byte-level BPE vocabulary, and the columns that encode and decode with it."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tablecast.llm.batches import (
    ArrayFunction,
    ColumnFunction,
    ArrayFunctionFactory,
    partition_udf,
    sanitize_text,
)
from tablecast.llm.bpe.codec import Codec


@dataclass(frozen=True)
class BytePairEncoding:
    """A vocabulary whose ids are also its merge ``ranks``."""

    ranks: dict[bytes, int]

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> BytePairEncoding:
        """Read a file of base64 tokens and ranks from ``folder``, by default ``$TOKENIZER_DIR``."""
        path = Path(os.environ["TOKENIZER_DIR"] if folder is None else folder, name)
        entries = (
            line.split() for line in path.read_bytes().splitlines() if line.strip()
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, text: Column | str) -> Column:
        """The token ids of the whole ``text``; there are none for a null or empty one.

        The names of special tokens are ordinary text. A text of any length is encoded whole, and
        the ids depend on nothing else: not on other rows, of which there may be none, or columns.
        """
        return self._udf(Codec.encode, "array<int>")(sanitize_text(text))

    def encoder(self) -> ArrayFunctionFactory:
        """:meth:`encode` for Arrow arrays, to be opened by a task that goes on with the ids."""
        return self._opener(Codec.encode)

    def decode(self, ids: Column | str) -> Column:
        """The bytes that a list of ids stands for; null is an empty list.

        A list with a null or unknown id gives null.
        """
        ids = F.col(ids) if isinstance(ids, str) else ids
        return self._udf(Codec.decode, "binary")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass: ``ids`` as little-endian 32-bit words, and ``decoded``."""
        return self._udf(Codec.round_trip, "ids binary, decoded binary")(
            sanitize_text(text)
        )

    def merges(self) -> pa.Table:
        """Every pair of tokens that makes a third, with the rank of that third."""
        splits = [
            (self.ranks[token[:cut]], self.ranks[token[cut:]], rank)
            for token, rank in self.ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in self.ranks and token[cut:] in self.ranks
        ]
        columns = np.array(splits, np.int32).reshape(-1, 3).T
        return pa.table(dict(zip(("left_id", "right_id", "rank"), columns)))

    def _udf(
        self, method: Callable[[Codec, pa.Array], pa.Array], returns: str
    ) -> ColumnFunction:
        return partition_udf(self._opener(method), returns)

    def _opener(
        self, method: Callable[[Codec, pa.Array], pa.Array]
    ) -> ArrayFunctionFactory:
        merges = self.merges()

        @contextmanager
        def opened() -> Iterator[ArrayFunction]:
            # A task has one core, and nothing may be left on the executor's own disk.
            with duckdb.connect(
                config={"threads": 1, "temp_directory": ""}
            ) as database:
                yield partial(method, Codec(self.ranks, merges, database))

        return opened
