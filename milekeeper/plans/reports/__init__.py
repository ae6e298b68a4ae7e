"""The eight standard member and flight activity reports, run alone or published as a suite."""
