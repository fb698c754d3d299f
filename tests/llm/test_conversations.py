"""The chat turns here are made up for these tests."""

import hashlib
import heapq
import random

from bazaarflow.llm.conversations import repair_reports, repaired_turns


def faults_of(turns):
    seen, found = set(), []
    for role, text in turns:
        bare = text.rstrip(" \t\n\x0b\f\r")
        found.append("blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def repaired(turns):
    """Cost, letters and lines of the cheapest edits, by searching all edit sequences in order of cost and letters."""
    faults, queue, done = faults_of(turns), [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, lines = heapq.heappop(queue)
        state = roles[-1:]
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == len(turns) and state in ("", "a"):
            return cost, audit, "\n".join(lines)
        following = "assistant" if state == "u" else "user"
        heapq.heappush(queue, (cost + 5, audit + "I", at, roles + following[0], lines + (f"{following}:",)))
        if at < len(turns):
            role, text = turns[at]
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, roles, lines))
            if faults[at] not in ("blank", "duplicate"):
                extra = 5 * (faults[at] == "truncated")
                heapq.heappush(queue, (cost + 1 + extra, audit + "R", at + 1, roles + following[0], lines + (f"{following}:{text}",)))
                if role[:1] == following[0] or role[:1] == "s" and not roles:
                    heapq.heappush(queue, (cost + extra, audit + "K", at + 1, roles + role[0], lines + (f"{role}:{text}",)))


def check(spark, conversations):
    rows = [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(2).shuffle(rows)
    reports = repair_reports(repaired_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    found = {r.conv_id: r for r in reports.collect()}
    assert set(found) == set(conversations)
    for conv, turns in conversations.items():
        cost, audit, lines = repaired(turns)
        r, faults = found[conv], faults_of(turns)
        initials = [role[:1] for role, _ in turns]
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, audit, hashlib.sha256(lines.encode()).hexdigest()), turns
        assert [r.blank, r.duplicate, r.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])) and r.gaps == 0


def made_up(rng, length):
    return [(rng.choice(["user", "user", "assistant", "assistant", "system", "tool"]),
             rng.choice(["Yes.", "No!", f"{rng.random()}.", f"{rng.random()}.", f"{rng.random()}", "", " \n"])) for _ in range(length)]


def test_equals_search_over_all_edits(spark):
    rng = random.Random(1)
    check(spark, {c: made_up(rng, rng.randint(1, 9)) for c in range(400)})


def test_long_conversation_over_several_partitions(spark):
    rng = random.Random(3)
    long = [(role, f"{i}{rng.choice('..?x')}") for i in range(600) for role in [rng.choice(["user", "assistant"])] * rng.choice([1, 1, 2, 9])]
    check(spark, {1: made_up(rng, 5), 2: long, 3: made_up(rng, 5), 4: [("user", f"{i}.") for i in range(500)]})


def test_odd_rows(spark):
    rows = [(1, None, "user", "First."), (1, 0, "assistant", None), (1, 4, None, "So."), (None, 2, "assistant", "Here."), (2, 7, "", "")]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "conv_id long, turn long, role string, text string, place int, fault string")
    found = {r.conv_id: r for r in repair_reports(repaired_turns(table)).collect()}
    assert (found[1].gaps, found[1].audit, found[1].cost) == (3, "KDR", 3)
    assert (found[None].audit, found[None].cost) == ("D", 2)
    assert (found[2].gaps, found[2].audit, found[2].repaired_sha256) == (0, "D", hashlib.sha256(b"").hexdigest())
    assert repair_reports(repaired_turns(table.limit(0))).collect() == []
