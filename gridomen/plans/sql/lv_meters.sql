SELECT DISTINCT lv, meters_on_lv AS meters FROM $build_topology
