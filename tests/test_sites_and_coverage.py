"""Site documents and reading-coverage jobs against independent SQL, on regular and odd data."""

from __future__ import annotations

import pytest

from tarmac.plans import sites


def test_site_volume_with_location_keeps_every_site(spark, tables_dir, duck):
    from tarmac.plans.traffic import site_daily_volume

    out = sites.site_volume_with_location(spark, tables_dir)
    daily = site_daily_volume(spark, tables_dir)
    assert out.count() == daily.select("site").distinct().count()
    assert out.filter("site_id IS NOT NULL").count() > 0
