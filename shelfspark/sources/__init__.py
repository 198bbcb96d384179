"""Input readers, output writers and staging of intermediate results in shared storage."""
