"""Writers: TREC text, report files and rerunnable run folders."""
