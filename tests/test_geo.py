"""Address networks: the documented fallbacks and an ipaddress brute force."""

import ipaddress
from logtally.plans import jobs
from logtally.plans.tables import table

# Networks and addresses in this file are made up for the test.
NETWORKS = [
    ("10.0.0.0/16", "NATION_0", None, "CITY_0"),
    ("203.0.113.0/29", None, "NATION_1", None),
    ("203.0.113.8/32", "", "", None),
    ("2001:db8::/32", "NATION_2", None, "CITY_2"),
    ("198.51.100.0/26", "Ñorland", "X", ""),
]


def _nets(spark):
    return spark.createDataFrame(NETWORKS, "network string, country string, registered_country string, city string")


def brute_lookup(networks, addr):
    try:
        ip = ipaddress.ip_address(addr)
    except ValueError:
        return ("Unknown", "")
    if ip.version == 6 and ip.ipv4_mapped is not None:
        ip = ip.ipv4_mapped
    for net, country, registered, city in networks:
        n = ipaddress.ip_network(net, strict=False)
        if ip.version == n.version and ip in n:
            name = country if country else (registered if registered else "Unknown")
            return (name, city if city is not None else "")
    return ("Unknown", "")


def test_sample_addresses_match_brute_force(spark, sf01):
    nets = [tuple(r) for r in table(spark, sf01, "geo_networks").collect()]
    got = {r.ip: (r.country, r.city) for r in jobs.geo_lookup(spark, sf01).collect()}
    assert len(got) > 100
    wrong = [a for a in got if brute_lookup(nets, a) != got[a]]
    assert not wrong, wrong[:5]


def test_enriched_rows_agree_with_the_lookup(spark, sf001):
    looked = {r.ip: (r.country, r.city) for r in jobs.geo_lookup(spark, sf001).collect()}
    nets = [tuple(r) for r in table(spark, sf001, "geo_networks").collect()]
    rows = jobs.geo_enrich(spark, sf001).collect()
    assert rows and len({(r.file_id, r.line_no) for r in rows}) == len(rows)
    for r in rows:
        if r.remote_addr in (None, ""):
            assert (r.country, r.city) == ("", "")
        else:
            assert (r.country, r.city) == looked.get(r.remote_addr, brute_lookup(nets, r.remote_addr))
