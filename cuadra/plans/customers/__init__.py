"""Customer jobs and reports: credit, contact data, companies, landlords and overall position."""
