"""The four output tables and the stages they are built from."""
