from tabulon.llm.recent import Recent, worker_cache


def test_common_keys_stay_and_memory_is_bounded():
    cache = Recent(str.upper, most=10, longest=5)
    for i in range(1000):
        assert cache["often"] == "OFTEN" and cache[f"k{i}"] == f"K{i}" and cache["too long"] == "TOO LONG"
        assert len(cache) <= 10 and len(cache.old) <= 10
    assert cache.made == 1 + 1000 + 1000


def test_another_version_starts_again():
    first = worker_cache("test", "1", len)
    assert first["abc"] == 3 and worker_cache("test", "1", len) is first
    assert worker_cache("test", "2", str.upper)["abc"] == "ABC"
