"""Texts of common licences and the one-line notices that refer to them."""

from __future__ import annotations

_MIT = """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

_ISC = """ISC License

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR
OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

# Licence name to its texts: the full text where it is given above, and usual notices.
KNOWN_LICENCES = {
    "MIT": [_MIT, _MIT.partition("\n")[2], "Released under the MIT License.", "Licensed under the MIT License."],
    "ISC": [_ISC, _ISC.partition("\n")[2], "Licensed under the ISC License."],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Released under the Apache License, Version 2.0."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "Licensed under the GNU General Public License, version 3."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.",
                "Licensed under the GNU General Public License, version 2."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under CC BY 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under CC BY-NC 4.0."],
}

# Canonical digests of full texts that are long: with and without the appendix on how to apply them, with
# the copyright line left open or filled in, and with either form of web address.
FULL_TEXT_DIGESTS = {
    "Apache-2.0": [
        "129294488cadbe2acee6d28d177d42a3acc4e0cfb69893738a3ca4965b35cdf9",
        "1503ed7ce6c2188ed269646562607a76b5c74bff588f36b20862ee3af525f3ea",
        "4f14b6cbdd362d5a6d1023eaee7538d57a6c9271c5e1de4bdc60e02a182c0730",
        "6fb8411669deea22294b6190fad00b8e39899d0b7b6c5cf97a3b15b47e129c38",
        "75acde0fb516a7ba4597dfc23680cf78281f7fae7f3b74a78e06ef83c1c375c6",
        "7dc0ccfedfe9cf9e59c97a3e43eea7b035a0e7a7be84d714acef36eb5c9fb4bc",
        "ac68c71d53e621b3beea1252644799f10f9c4712422f05798ef36f47219e5ad1",
        "f9138026e58bdb767e6c6e974637ff9aacbaedf2695e30fef144e5d7d84448ff",
    ],
    "Artistic-1.0-Perl": [
        "bc4d0c00d493021b9f3b1041689fa28b4bf980cf2e37601f7cb475a7265e3b93",
    ],
    "BSD-2-Clause": [
        "18a4ded338bbc2e1519cd794de3c17e3d5fe9628e240824c584fecdebe777a72",
        "1e519f8916dca74c89371617f4339d40a4ed3bb71e801c14aa72e8071bafaf81",
        "4b12427c919036fc08e3d3d6bda2d2d0fed58212d4c5dfc57237af4a66887098",
        "5151319f99abfc15f9a1aab05c799faf3b0e5715fac5a5812b9d3566ae984374",
        "6a5d49c15e02e9e94957d78177d86e8631be9a19549a7cfd2e8c3be2699f00b9",
        "7be8178e4e9d0dea6ff4b04bd52bd086d7ea8386a5a6e09760df916bae5d42d2",
        "85c46767b6234227cebe127f5c22b9ede02ee48dda5f148ccefe8432c4d93221",
        "982589ab4ef486a958cd7491482ccd8c49f9642dbec1ec15dc8c42fb34e1be4f",
        "a22a1b1fd2de7816d322e7e5704778af52b1861158deb8a3cc441af54046dc0f",
        "f660a20fd170fe8b6282213c3411227a553f1451ee95bd49ed6ca3abe7045314",
    ],
    "BSD-3-Clause": [
        "033277db679b3d4f47d218756716157e16923afce7d1363dd3ea9f564dd86142",
        "1e9eef4db1751b3ae8a4dcf0e099423200fc2acbba0f11dd8a9441b2bf87f686",
        "21ce5e311a0ef74591e636cf6d0a236029bcaa0ee86324ac68d5748657aa8651",
        "38fd920f7f44681276524b9eeb0dc3204ae0799611f1e58ed67a248fd34f418d",
        "404ff8f2fc4d55cf542e6b718f0d3f654a4a3a122a40fe7ff86a25af7799d795",
        "4079d1a9108ca437dd29ac26e1f73dbf7bb3b61ba3392438373db7018cf188c3",
        "689db676271cfc03ea026f41ad21395c74a67418c578f008cc10d566adb49909",
        "69fcedb70fd1930cb5d773bb71eb605a3aec6362c678302194666d60ca468f71",
        "6cd2ec4c1707d264427cffd6a4120fb4ce726f221152e3e5c63f8b57d2e1693e",
        "6e5bc7d06b9485f41b9e2e272443a94351b113b594b4615a14a64b741fc6d298",
        "76b173bb2a6492f7941f15493bc75af0a3afc02b9cde5cdc0cad10b180455932",
        "8ba6133c391f099f3936e999218e881ea570d37c2b504821ed3199d4b5421c47",
        "907ca4d9e1b9f1f0223143275558eb7e180c2921a94eeb951ee099bef4515792",
        "9722c723779d44d611759bb0fd8a113b34bd46d725cf5bc3b672ad2bf58e5763",
        "9cd680d56db42f3a510ba3089570ba3abf28066291ae57ecf32e4d67e6527310",
        "a98dcf53df2bd8167b86d686bd31e35ec3ce68b6547752821db35a456f3ad5bb",
        "ab96d546e6cc543d5b4293c719e371f5b0d14297d55a21baa6643452a92007ce",
        "b536256d0b61091ad2cda89d63232c6cf16ee6e2b61f36723af05fb63f4e3efd",
        "cf9fea19504c6a22c8a429209096b0faf491f15645697459011a1d24ba61d15a",
        "d0a339eb5454123c6a1f2696aace557e0561866f3fe33b93ffad58ecfcab7060",
    ],
    "CC-BY-SA-4.0": [
        "6fd32d7fe30fa66c101714769c97e3e375bdf90cc19532508e2dfb4d98a92a9d",
    ],
    "CC0-1.0": [
        "96bdc7f63190fb4bd1ae584b890300ed7517d858b34c945642a3b9b2f1612a5f",
    ],
    "GFDL-1.2": [
        "8446e2329e3fe2b35501056164a645d74fef33dc1b8a2a132629bf1935fa72e7",
        "b1f65daa9629999daa8f6054cae35d89d60ee1849ea0b7633e5344aa68b9b338",
    ],
    "GFDL-1.3": [
        "5b157581d13408f14fb2a5239bf7cd819b15b3b79a5bb413122811f990dd30d2",
        "961b6d8afa12e353079f8676ad28084c800a46123e76f7f4f7e7f81df82289dc",
    ],
    "GPL-1.0": [
        "623616c29d1b130de555ac918949fb7b05b67711999871d9d8f68d4639e91089",
        "91b305cf86edf86f06cf0d2e2fd9a19411380eed7bcaf9a3cfd5df4653d4fa22",
        "a39d7cceab675e14bdc24e269448ac0ed44fdef25178b183064cd4b35b8d2e7b",
    ],
    "GPL-2.0": [
        "255577de4e1e5d93258ddab6c40c41231b97e109d43f4b552501c6d77285763b",
        "347eef57a7190d22ef1598afc17d6eea735907b5b65051679bc93ff1b68a87b0",
        "688cb50d2cc8b9b342ac03dd4b8af43e473dd0974b2250d4362cd69761b4bd71",
        "a0f052fe8540a21e2bf7e35a53e28107fc15b51d669013a73235a8245dc43a70",
        "c33d2f29477d94c3f3e48ae230c47966a4f4c05a0f6087cf607e1589848d2986",
        "cf74dfa78ca9ac981c7ae9e50c4ecfb828df2e5ef2f1646368388676215766b5",
    ],
    "GPL-3.0": [
        "5f114d4d0a8fefc951520cdea3a7aa92a836dac8d59c48da00447164db78f56d",
        "644d34efaab6e745ac868196956405d16f4267586070f976c1cf66260419ec5c",
        "68ca42869e9a3e25843be66c6f296ce2b1f3629ac71d77465db0636dc8781c06",
        "71ebfd10fca4514433d163174bf2f5e27e4829ad059834ac56dae1098f4ebe49",
        "a17c47560dd0c5b6206e7a2bbd1063ee1509014c9cf91a94b2cd4a87fe05dbfa",
        "d0789f68ce73b9e5aca95bb2dba2f119b08a484f0c2b8875edd430f7ac40622c",
        "d0d54171bb7c79f9615aa922ae38e293fb157ab8fa8a5b40b3cd553c7a2f87e1",
        "df20d6920a2688bef2bb6fb95fc7472aa40799a7027c0ce468190c67658a9656",
    ],
    "LGPL-2.0": [
        "1862ecc2c3c5e3b9e88481e95603c88e089c43e9d5702b2ec01391491b606a9e",
        "b927da98cda221c8fbc56dfd2b6b2e80f6df686482d12dbac6b79da1ce6bb98a",
        "e29dcc167f8a363847b3c4b0a7ced67d7a2bb7b9112a3311b6877a9c0570d635",
    ],
    "LGPL-2.1": [
        "2858f5a00f6672bd47f63b69b9bf4e1bc31f3541b08a5a263e59d9b384f72fdc",
        "2a9689b90bf823adea3df9024818d21d6041c74f3f12ab46ac5ac4d86f654b2e",
        "ac0856eb11aebb30c08445444c942c1ddcde9d0a0447c9ed2b8a19ab7d51eba5",
    ],
    "LGPL-3.0": [
        "aae2b222477171fb64e298e7965e768a9a6f85320646b266c94399ac029d42be",
    ],
    "MPL-1.1": [
        "26ba73e836ecb04fe87d5eca80ca27cff1afa2d7683455be1517bd23b8d27986",
        "cbbde7eeab9b4d180dc00b34252f800e97fb1cddbab38ed8c0c73b956dc2cbf6",
    ],
    "MPL-2.0": [
        "9eab7902f21bef0326dee4ed0cae1402c781cbf1f8e3dbeed6fbe176d641bb13",
        "f82071285728ca3ec7685ee9bc4acdae0b8267142a4d20b8f1805eabedb4a98a",
    ],
}
