"""Named jobs: each composes operators into one result from the raw inputs."""
