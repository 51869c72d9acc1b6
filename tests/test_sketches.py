"""Sketch estimates stay within their stated error against exact counts."""

from __future__ import annotations

from oratio.plans import jobs


def test_approx_top_speakers_within_bounds(spark, sf01):
    exact = {(r.speaker_name, r.party_name): r.speech_count for r in jobs.speech_counts_by_speaker(spark, sf01).collect()}
    n = sum(exact.values())
    tenth = sorted(exact.values(), reverse=True)[9]
    est = jobs.approx_top_speakers_by_count(spark, sf01).collect()
    assert len(est) == 10
    assert [r.estimated_count for r in est] == sorted((r.estimated_count for r in est), reverse=True)
    for r in est:
        true = exact[(r.speaker_name, r.party_name)]
        assert abs(r.estimated_count - true) <= 0.001 * n
        assert true >= tenth - 0.002 * n
    listed = {(r.speaker_name, r.party_name) for r in est}
    assert all(k in listed for k, v in exact.items() if v > tenth + 0.002 * n)


def test_approx_distinct_speakers_within_five_percent(spark, odd_dir):
    clean = jobs._clean_written(spark, odd_dir)
    pairs = clean.filter("speaker_name is not null and party_name is not null").select(
        "speaker_name", "party_name").distinct().collect()
    per_party: dict = {}
    for r in pairs:
        per_party[r.party_name] = per_party.get(r.party_name, 0) + 1
    per_party[None] = len(pairs)
    est = {r.party_name: r.estimated_speakers for r in jobs.approx_distinct_speakers(spark, odd_dir).collect()}
    assert set(est) == set(per_party)
    for party, true in per_party.items():
        assert abs(est[party] - true) <= 0.05 * true
