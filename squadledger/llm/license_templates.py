"""Notice templates for common licences."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One variant of a licence notice. Licences in a ``family`` have nearly identical wording."""

    license: str
    family: str
    terms: str
    text: str


PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
NON_COMMERCIAL = "non-commercial"
PROPRIETARY = "proprietary"

# The texts below are the licences' standard notices and their usual short forms.

_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the {name} as "
    "published by the Free Software Foundation, either version {version} of the License, or (at "
    "your option) any later version."
)
_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)
_CREATIVE_COMMONS_LICENSES = (
    ("BY", "Attribution", PERMISSIVE),
    ("BY-SA", "Attribution-ShareAlike", COPYLEFT),
    ("BY-NC", "Attribution-NonCommercial", NON_COMMERCIAL),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", NON_COMMERCIAL),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", NON_COMMERCIAL),
)
_APACHE_NOTICE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
    "except in compliance with the License."
)
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    'and associated documentation files (the "Software"), to deal in the Software without '
    "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
    "distribute, sublicense, and/or sell copies of the Software"
)
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met"
)
_ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
    "without fee is hereby granted"
)
_MOZILLA_NOTICE = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
_UNLICENSE_NOTICE = (
    "This is free and unencumbered software released into the public domain."
)

COMMON_TEMPLATES = (
    LicenseTemplate("Apache-2.0", "Apache", PERMISSIVE, "Apache License, Version 2.0"),
    LicenseTemplate("Apache-2.0", "Apache", PERMISSIVE, _APACHE_NOTICE),
    LicenseTemplate("MIT", "MIT", PERMISSIVE, "under the MIT License"),
    LicenseTemplate("MIT", "MIT", PERMISSIVE, _MIT_GRANT),
    LicenseTemplate("BSD", "BSD", PERMISSIVE, _BSD_GRANT),
    LicenseTemplate("ISC", "ISC", PERMISSIVE, _ISC_GRANT),
    LicenseTemplate("Unlicense", "Unlicense", PERMISSIVE, _UNLICENSE_NOTICE),
    LicenseTemplate("CC0-1.0", "CC", PERMISSIVE, "CC0 1.0 Universal"),
    LicenseTemplate("MPL-2.0", "MPL", COPYLEFT, _MOZILLA_NOTICE),
    LicenseTemplate(
        "All-Rights-Reserved", "Reserved", PROPRIETARY, "All rights reserved."
    ),
    *(
        LicenseTemplate(
            identifier, "GNU", COPYLEFT, wording.format(name=name, version=version)
        )
        for identifier, name, version in _GNU_LICENSES
        for wording in ("{name}, version {version}", _GNU_NOTICE)
    ),
    *(
        LicenseTemplate(f"CC-{code}-4.0", "CC", terms, wording)
        for code, name, terms in _CREATIVE_COMMONS_LICENSES
        for wording in (f"CC {code} 4.0", f"Creative Commons {name} 4.0")
    ),
)
