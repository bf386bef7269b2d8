"""SentencePiece encoding of pre-tokens: text segments whose boundaries no piece can cross."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from cuadra.llm.tokenization import CachingEncoder, pre_tokenize

_SPACE_SYMBOL = "▁"


class PieceModel:
    """Splits texts into pre-tokens and encodes each as it would be encoded within the full text."""

    def __init__(self, model: bytes) -> None:
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        probe = " ﬁ  Ａ\t\n"
        preserves_text = processor.normalize(probe) == f" {probe}".replace(
            " ", _SPACE_SYMBOL
        )
        if not preserves_text or not processor.is_byte(processor.piece_to_id("<0x00>")):
            raise ValueError(
                "The model must leave text as it is and fall back to bytes."
            )
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for piece_id in range(processor.vocab_size()):
            if not (processor.is_byte(piece_id) or processor.is_control(piece_id)):
                piece = list(
                    processor.id_to_piece(piece_id).replace(_SPACE_SYMBOL, " ").encode()
                )
                can_split[piece[:-1], piece[1:]] = False
        self._apart = can_split.ravel()
        # The model prepends a space to its input. A sentinel character that never merges with the
        # next one keeps that space out of the pre-token.
        self._shield = chr(1 + np.flatnonzero(can_split[1:128].sum(axis=1) == 192)[0])
        self._shield_pieces = len(processor.encode(self._shield))

    def split(self, texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
        """Return the pre-tokens of all texts and the offsets that delimit each text."""
        texts = pc.replace_substring(texts.cast(pa.string()), _SPACE_SYMBOL, " ")
        prefix = pc.if_else(pc.equal(texts, ""), "", " ")
        return pre_tokenize(pc.binary_join_element_wise(prefix, texts, ""), self.cuts)

    def encode(self, pre_tokens: Iterable[str]) -> list[list[int]]:
        """Return the token ids of each pre-token."""
        encoded = self._processor.encode(
            [self._shield + pre_token for pre_token in pre_tokens], num_threads=1
        )
        return [ids[self._shield_pieces :] for ids in encoded]

    def count(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the number of pieces in each pre-token."""
        return pa.array(map(len, self.encode(pre_tokens.to_pylist())), pa.int32())

    def spellings(self) -> pa.BinaryArray:
        """Return the decoded bytes of each piece, indexed by piece id."""

        def decode_piece(piece_id: int) -> bytes:
            piece = self._processor.id_to_piece(piece_id)
            if self._processor.is_byte(piece_id):
                return bytes([int(piece.strip("<>"), 16)])
            return piece.replace(_SPACE_SYMBOL, " ").encode()

        return pa.array(
            map(decode_piece, range(self._processor.vocab_size())), pa.binary()
        )

    def cuts(self, data: np.ndarray, _offsets: np.ndarray) -> np.ndarray:
        """Return a mask of split points: bytes that never follow the previous byte in any piece."""
        is_boundary = np.ones(len(data), bool)
        is_boundary[1:] = self._apart.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        return is_boundary


class PieceEncoder(CachingEncoder):
    """Encodes texts that already start with the leading space the model would add."""

    def __init__(self, model: PieceModel) -> None:
        super().__init__()
        self._model = model

    def _tokenize(self, pre_tokens: Iterable[str]) -> list[list[int]]:
        return self._model.encode(pre_tokens)

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return self._model.cuts(data, offsets)
