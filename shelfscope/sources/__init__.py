"""Readers for the drop-zone tables (file listing, text lines, vendor map,
archive) and the cell forms derived from them."""
