"""Build the star schema's date dimension and four fact tables from order entry, supply plan and accounting data."""
