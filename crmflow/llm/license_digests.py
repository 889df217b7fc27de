"""Digests of long licence texts, by SPDX identifier.

They are the first of ``crmflow.llm.licenses.unit_digests`` for the text as its
publisher gives it, with and without the appendix behind its terms, and with
links of both schemes.
"""

KNOWN_DIGESTS = {
    "Apache-2.0": """
        00fb019d5fe680aa5c12ee5da37eb9605c50199f3e4c68d6adf9f690eca8ef4b
        169cfe528bc6d250ef6f0b4f7ebcf614a0c39fdbdda9cdaf6c13eb06407264b3
        1b94057bcc36c0e54b7687316549ba1c9c1861c258523b3a0700402eb5700717
        231044330b5afd3bf5f2000d300bb3a1e4aa6fe92932a483b116322dd29571e8
        30a9f3762f4fa9d73323bf33cf6cbe0fcbab4663306b9035c8e32aec5fb74d61
        3488d7094b0d8a00dc2386ad82f69a853b7e0418abc852780007896d692ec40c
        3834732bff3369b878764f7aa5a06464c6cce3aee0a1addfdc9a1cdd1740aff8
        3915029d1b81676311fb73b017b2497f54f462fee2a443aa769b68ab93e915cb
        3fd6e66872c4f53a12f3b2248d37fff55d66f40987bc6c7fa574e720d736e8eb
        4313e8f59ec53be1eb3a91b9f1f1a65fc82f71e90ca199e2278afcd5fa09dc61
        4455d2d3dc72524b24f2bbced31ef70fe493f7f8959af4c61f6c3f4008f22162
        5f933aaaaf0411ab25207b0ce76d19b9660c44eea959a4183cce137f63b30f50
        711455f62ae95a3fe3277975e395cc9704617fbc2a7fced206bf5006fdc1c9ce
        78655c76814eb1b28605a7f57fc13d00775ee053fb3531b51a4a832b1f46196a
        81d264043528bfc0b550017485469a909bd17a4e75d3aa652f8b487a06d9bb77
        83d70bef3da9c5b68b3894c843bee728b9eb5488707321efcc42db9dc67a317a
        968beaed0ec8e491dbb688bb0bcddf28774b34285682828333c0456eaa5c7513
        aeffb34c822e7429c1c896281a951a52fdd8325ae2d41b791a8150f18f8a3b04
        b3c3e5e6fe116a23765410bd108ded267809b04d04425a12460bafab7e4bbfd9
        bc49285e264128e797da96a97bd9421882ab6bb7a821c4db171844c877abcdc5
        c082c0f4ba852e231fa6b256f66ffb7873ae55f1f579214efc41d1d74769d851
        d2cd5d7218aa9d22813fefad3af851ee4fe6fd619f3cae309110ef2c65e82e61
        e2598556063717adca110921aa45e205dc2e345c499516907a4215983ae112e8
        eb9f9aa8f8b3c6afdde11d92c947ee6d76fa4e2b474e7200d6191385fcc6fc31
        f55b20d031dabc0b9dab7e7b9d7170161223a31a3599c387b4ac3fc5df74a20d
        ffe2a3bacaffb54d3e45471e2046a6c65bf21916fd4184caec5b6e60a892310a
        """,
    "CC-BY-SA-4.0": """
        04b3a81430d466904a958a78fe55f6100057eab586e479f7c298ffb21d9b991e
        """,
    "CC0-1.0": """
        4cf840924872bee6fcc01dca7e7433390726e15fad7fb23ef11b728d59a387c8
        """,
    "GPL-1.0-only": """
        7b9a4eb0ef713965aa5e408c3a2218afbafffc54e4defb0006d8771ea46e9706
        96da783515865ff98583b3c9583212864ab79b9c711445a6efe80b7de47dcb71
        dd0a806fd4156aa0e3ce749818ad38d3af9895eca5d6e425598c38fb42f16164
        """,
    "GPL-2.0-only": """
        195a802ed8f75dfb9bae03a653dc4bb1d8b0b0fd260eaafaba1b29ca4d34f8d2
        839c2b6e5c969cf1748d4e3f9bfcc2a1febd6e3abfd06517c38e4e296a604e06
        ae83c6d8889fffd211aa0c5810df31d16ff34c5689a78d54ba64599cbe5eb9c0
        e0d38808f2ada07694f4acd54b1d7f3e0af6caab9f16ac52c18c87f1088815f3
        f2a568863c850f1cad3e9dd3700e4e1e8eaf39e290b305c94b7ce0ca5cf71369
        fc353f3e984964c6143929de41a10d4559342dc35fdba23236e3003f8a86ff88
        """,
    "GPL-3.0-only": """
        0ad8b9de4229bb92bbd1af9dcf2b2703cce5d8acb5930a6d4f5e433d587b510b
        1690e19415c5a7f2aafcfe8688b49992dcaff49e402fd2bf1be27b63e1987957
        24f70dd7e40d62917fb42320f679e1ec883b663e8d93be097c83dd2f222d8e22
        3cad5d1c5ccfa6784ad09db05d2b3978281a540546f4454be25020edc5f227e8
        999535e2e135f68b682fe3057fde3eb7f8246b62c116a3d9aecd0a12416c4f1c
        a317e02be6041c465bcb570a733a644dcfd37cbfb79461930b49cb1ffbdc7e9e
        aabc82ccc2b4c27f67c861648defbe0849decc5abd6d3cf4f176ddbb3c6b6432
        f0161d9dfdacf67cb7f1c4281ed822e38d09ca8bdda025e114f44035d0b0bcf5
        """,
    "LGPL-2.0-only": """
        9f22edc16fd9cf296889cafe6084fde119b524eaa533ccbb7ee3db177d251b75
        b0145878f51a9af7c21ed5c88df1f3529de7cb5410a6cc793d40407fa51b2779
        ff2eb0c93286276a4dbc5bdf80b940b138becd77ca68726accfd34344736d092
        """,
    "LGPL-2.1-only": """
        014aff4c551085210f6f4f8d35e23d1e7968216d15b599f45121f80b48849fa0
        2723fbba86c1967decaa17866a115912cbce612d3d103c2aeba4a38229f990db
        7d60b325164e8ab3090c2ef9c13bbf0267a5eb93141085d9a5a3e933c935d3cd
        """,
    "LGPL-3.0-only": """
        6ef9f8686662ac084b12426fed36eee6de525ef87b5c03d329fa7ea4869637e0
        """,
    "MPL-1.1": """
        221e50232a7e6f3ceeede92606d164c053c98c2046a09bef01f67c910a3ba37a
        875e18a30f653c59c81a514ae1a1c6c7ab35906811a84ccb382db9ff61384cd3
        """,
    "MPL-2.0": """
        806424b7ac720777051ca186fb83b4f4e7b50fcab95788e1dd4fd37eb7df53a1
        f725d8f8b1802e5be524d68ccd6201f7c9043ee4bac1774984121a66907d74dc
        """,
}
