"""Precomputed `text_digest` values of long public licenses, keyed by SPDX identifier.

The first digest covers the full published text. Where an appendix follows "END OF TERMS AND CONDITIONS",
the other two cover only the terms, with and without that line. The digests must be recomputed if
canonicalization changes.
"""

LONG_LICENSES = {
    "Apache-2.0": [
        "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2",
        "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa",
        "4a5c997f699d48a9d5d896407c9483ff173d598244ff0c434b9d500b0a6e23c1",
    ],
    "CC0-1.0": ["2132d310533b586537ad67cc28b2334fc533ec4cf489177ae01f89954523c1de"],
    "GFDL-1.2": ["72357a850e2492344ea5e1d664289684f1f3ce5b4cb4c53639e49d0606ee702d"],
    "GFDL-1.3": ["bf2f5f34a43839d76b62a96ea4c444b0f5c65f868c1c33ce2cd7326dbbd74ca9"],
    "GPL-2.0": [
        "d0babbbecdf79f33932123211cf47463348782114b34c9e0a89121d320cfd216",
        "021752f93e2231708121d504a1dbd244328603dad0983caa9b02d104f4fe9201",
        "2f0ac4ec5c90de43858a7a2d42a5eea6cf8e00253c7a829316dc98ccb1ed7d39",
    ],
    "GPL-3.0": [
        "ccdeb05e67a2380eeb662c087b0c6b3c10fd963ecd4839335572d93fad6234fc",
        "702e7a145b76bd323de27248eb5c958d0cb99a43fcedfc59246e831cb7c7127a",
        "76695aa123f4ac05c6b4c0152a69973dfc9b602756d9d1c8b727de43bcb6e5d9",
    ],
    "LGPL-2.1": [
        "998a455a33c81172e99df63fae5603d37634d380779014e3718a5157a2e7d304",
        "879225b0fceee65f62c4f16f3e936a17737a447395923f65917ebfc123e29946",
        "79f7cf06f8294cd2da424d964a0cae605f765e5f0f91348b8e864457dcea23c1",
    ],
    "LGPL-3.0": ["de643349c19865e641f202cd74f5edaba8e8cbd54e7a22b34451e2df5bab6719"],
    "MPL-1.1": ["1adfee16fe5f4e85e6c6dc82810298da23e693431f32567dbe2345c15ac13a6d"],
    "MPL-2.0": ["9d4a61991a6c201146d8a4b1162e8da81d6411027936a0c6ca6484931934c562"],
}
