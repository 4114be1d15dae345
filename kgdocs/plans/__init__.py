"""Named queries over a knowledge-base folder, batch jobs, and reference SQL."""
