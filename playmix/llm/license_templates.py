"""Default licence name and notice templates for the licence scan."""

from playmix.llm.licenses import Template

# Minimum similarity for a notice to match. Names must match exactly, as a single word can distinguish two licences.
NOTICE_MIN_SIMILARITY = 0.8

# The four licence families included in every report.
FAMILY_TEMPLATES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)

# Names of specific versions, variants and other licences.
NAME_TEMPLATES = (
    Template("gpl-2.0", "GNU General Public License, version 2"),
    Template("gpl-3.0", "GNU General Public License, version 3"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("agpl", "GNU Affero General Public License"),
    Template("gfdl", "GNU Free Documentation License"),
    Template("apache-2.0", "Apache License, Version 2.0"),
    Template("mpl", "Mozilla Public License"),
    Template("cc-by", "Creative Commons Attribution"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc0", "CC0 1.0"),
    Template("all-rights-reserved", "All rights reserved"),
)

# The opening sentence of each licence's standard notice.
NOTICE_TEXTS = {
    "mit": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction
    """,
    "bsd": """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met
    """,
    "isc": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted
    """,
    "apache": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License
    """,
    "gpl": """
        This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation
    """,
    "unlicense": "This is free and unencumbered software released into the public domain",
}

TEMPLATES = (
    *FAMILY_TEMPLATES,
    *NAME_TEMPLATES,
    *(
        Template(label, text, NOTICE_MIN_SIMILARITY)
        for label, text in NOTICE_TEXTS.items()
    ),
)
