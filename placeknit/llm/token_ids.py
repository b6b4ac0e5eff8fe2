"""Encode full texts to token ids with a tokenizer from the ``tokenizers`` library."""

import codecs
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from placeknit.llm.batches import flatten_to_bytes
from placeknit.llm.fragments import map_fragments, create_worker_cache

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# A word of Latin, Greek or Cyrillic letters, which a byte-level pre-tokenizer does not split.
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+")


class TextEncoder:
    """Serializable encoder for Spark tasks. Matches the library's ids, without special tokens, truncation or padding.

    For plain byte-level tokenizers, texts are split at boundaries where the library would split them anyway, and
    each distinct fragment is encoded once. All other tokenizers receive whole texts.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = spark.sparkContext.broadcast(tokenizer)
        self._memo = create_worker_cache(spark)
        self._id_type = "H" if max(tokenizer.get_vocab().values()) < 2**16 else "I"

        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._cuts_texts = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
            and not any(
                token.content.isalpha() or set(token.content) & set(" \n.,")
                for token in added_tokens
            )
        )
        # Whitespace is split differently when followed by an added token or by more whitespace.
        self._doubtful_bytes = {
            *_UNICODE_SPACE_LEAD_BYTES,
            *(token.content.encode()[0] for token in added_tokens),
        }

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as one flat array, and each text's offsets into it."""
        data, starts = flatten_to_bytes(texts)
        packed, offsets = map_fragments(
            data,
            starts,
            self._may_cut(data, starts),
            self._encode_each,
            self._memo.value,
        )
        ids = packed.view(self._id_type)
        return ids, offsets // ids.itemsize

    def close(self) -> None:
        """Destroy the broadcasts so that workers can release the tokenizer and their caches."""
        self._tokenizer.destroy()
        self._memo.destroy()

    def _encode_each(self, fragments: list[str]) -> Iterator[bytes]:
        """Yield packed ids per fragment. Plain words go directly to the BPE model, which takes a third of the time."""
        tokenizer = self._tokenizer.value
        alphabet = _byte_alphabet()
        tokenize = tokenizer.model.tokenize
        for fragment in fragments:
            if self._cuts_texts and _PLAIN_WORD_PATTERN.fullmatch(fragment):
                ids = [
                    token.id
                    for token in tokenize(
                        codecs.charmap_decode(fragment.encode(), "strict", alphabet)[0]
                    )
                ]
            else:
                ids = tokenizer.encode(fragment, add_special_tokens=False).ids
            yield array(self._id_type, ids).tobytes()

    def _may_cut(self, data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Return a mask of safe split points.

        These are before a space or newline that precedes a word, after that newline, and between an ASCII letter
        and a following period or comma.
        """
        split_mask = np.zeros(len(data), bool)
        if self._cuts_texts:
            byte, next_byte = data[:-1], data[1:]
            is_word = data > ord(" ")
            for ambiguous_byte in self._doubtful_bytes:
                is_word &= data != ambiguous_byte
            # Do not look ahead into the next text.
            is_word[text_starts[text_starts < len(data)]] = False
            precedes_word = is_word[1:]
            is_line_end = precedes_word & (byte == ord("\n"))
            is_letter = (byte | 0x20) - ord("a") < 26
            split_mask[:-1] = is_line_end | precedes_word & (byte == ord(" "))
            split_mask[1:] |= is_line_end | is_letter & (
                (next_byte == ord(".")) | (next_byte == ord(","))
            )
        return split_mask


def _byte_alphabet() -> str:
    """Return the byte-level vocabulary's character for each byte: itself, or the next unused one from U+0100."""
    characters = sorted(ByteLevel.alphabet())
    substitutes = (character for character in characters if ord(character) > 255)
    return "".join(
        chr(byte) if chr(byte) in characters else next(substitutes)
        for byte in range(256)
    )
