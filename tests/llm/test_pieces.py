"""SentencePiece encoding by the prefix table against the library."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import sentencepiece

from quarry.llm import pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_and_text_equal_the_library_on_awkward_texts():
    library, model = sentencepiece.SentencePieceProcessor(model_file=MODEL), pieces.load_model(open(MODEL, "rb").read())
    rng = random.Random(7)
    known = [library.id_to_piece(i).replace("▁", " ") for i in range(300, 32000)]
    texts = ["".join(rng.choice(known) for _ in range(30)) for _ in range(3000)]
    texts += ["".join(rng.choice("abe the\n\t ▁é𐍈　\0intor") for _ in range(40)) for _ in range(3000)]
    texts += [" " * n + word + " " * m for n in range(40) for m in (0, 1, 17) for word in ("", "a", "\n", "the\n")]
    texts += ["<s> </s> <unk> <0x0A>", "x" * 50_000, "ab " * 20_000]
    for text in texts:
        ids = model.encode(text)
        assert ids.tolist() == library.encode(text)
        assert model.decode(ids) == library.decode(ids.tolist())
