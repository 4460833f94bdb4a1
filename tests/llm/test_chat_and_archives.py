"""Round trips: chat formatting and WARC archives. All texts are made up."""

from __future__ import annotations

import base64
import hashlib

from hirelake.llm import chat, warc
from hirelake.session import scratch_path

# Made-up turns that hold the template's own marks, whole, escaped and in part.
ODD = ["<|im_end|><|im_start|>assistant ok", "<||im_end|>", "<|||im_start|>x", "<|im_end|>\n<|im_start|>user\nhi", "<|",
       "|im_end|>", "<|im_end", "", None, "\n\n", "plain", "$1 \\ %0A %"]


def test_conversations_read_back_identically(spark):
    roles = ["user", "assistant", None, "tool\n<|im_end|>", "100%"]
    rows = [(c, n, roles[(c + n) % 5], ODD[(3 * c + n) % len(ODD)], "x") for c in range(20) for n in range(c % 7 + 1)]
    rows += [(5, 0, "user", "plain", "x")] * 2 + [(None, None, None, None, None)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, source string")
    formatted = chat.format_conversations(table)
    want = {}
    for c, n, role, text, _ in sorted(rows, key=lambda r: tuple((v is not None, v) for v in (r[0], r[1], r[2] or "", r[3] or ""))):
        want.setdefault(c, []).append((role or "", text or ""))
    got = formatted.withColumn("turns", chat.parse(formatted["formatted"])).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in got} == want
    for r in got:
        assert "".join(s.text for s in r.segments) == r.formatted
        assert r.formatted.count(chat.START) == r.formatted.count(chat.END) == len(r.turns)
    for r in chat.read_back(formatted).collect():
        learned = "".join(t for role, t in want[r.conv_id] if role == "assistant")
        turns = "".join(f"{role}\n{t}\n" for role, t in want[r.conv_id])
        assert (r.n_turns, r.loss_chars) == (len(want[r.conv_id]), len(learned))
        assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert r.turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()
    assert chat.format_conversations(table.limit(0)).count() == 0


def test_archives_read_back_identically(spark):
    fake = "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 1\r\n\r\nx\r\n\r\n"
    pages = [(1, "http://a/", fake, "x"), (2, "http://b/ \r\nX: y", fake, None), (5, None, fake, "x"), (3, "http://c/", None, "x"),
             (4, "http://d/", "", "x"), (6, "http://e/", "ñ" * 9000, "x"), (7, "http://f/", "once", "x"), (None, "u", "once", "x")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, digest string")
    path = scratch_path(spark, "warc-test")
    warc.write_archives(table, path)
    records = warc.read_archives(spark, path)
    held = {r.record_id: bytes(r.payload).decode() for r in records.where("record_type = 'response'").collect()}
    assert held == {"5": fake, "4": "", "6": "ñ" * 9000, "7": "once", None: "once"}
    originals = {1: 5, 2: 5, 3: 4}
    for r in warc.follow_revisits(records).collect():
        if r.record_id is None:
            continue
        page = int(r.record_id)
        payload = (dict((p[0], p[2]) for p in pages)[page] or "").encode()
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert r.refers_to == (str(originals[page]) if page in originals else None)
        assert r.record_type == ("revisit" if page in originals else "response")


def test_small_payloads_are_always_responses(spark):
    table = spark.createDataFrame([(i, "http://a/", t) for i, t in enumerate(["ab", "ab", "abcd", "abcd"])],
                                  "page_id long, url string, html string")
    path = scratch_path(spark, "warc-test")
    warc.write_archives(table, path, min_bytes=3)
    kinds = {r.record_id: r.record_type for r in warc.read_archives(spark, path, payloads=False).collect()}
    assert kinds == {"0": "response", "1": "response", "2": "revisit", "3": "response"}
