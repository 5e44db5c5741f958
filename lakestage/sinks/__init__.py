"""Writers: by-name table writes, the single named CSV export and the document export."""
