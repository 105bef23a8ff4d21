"""Reading release tables, decoding workbook cells and saved pages, and writing outputs."""
