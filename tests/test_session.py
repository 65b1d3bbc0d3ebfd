"""Shipping the package to Python workers."""

import time
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

from sonicframe import session


def test_jobs_of_several_threads_ship_the_package_once(monkeypatch):
    added = []

    def add(path):
        time.sleep(0.1)
        added.append(path)

    monkeypatch.setattr(session, "_SHIPPED", set())
    spark = SimpleNamespace(sparkContext=SimpleNamespace(applicationId="several-threads", addPyFile=add))
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(session.ship_package, [spark] * 4))
    assert len(added) == 1
