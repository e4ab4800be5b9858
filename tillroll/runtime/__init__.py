"""What every job needs from the cluster: a session, shared scratch space, and the size of its inputs."""
