"""DataFrame transformations for cleaning, panel construction, audits and reports."""
