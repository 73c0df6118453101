SELECT DISTINCT mv, meters_on_mv AS meters FROM $build_topology
