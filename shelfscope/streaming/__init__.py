"""File-stream flavours of the weekly review and of archiving."""
