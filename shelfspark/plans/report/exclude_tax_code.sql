SELECT * FROM tax_links WHERE tax_code <> 7
