-- The distance between the rows `here` and `there`, from the straight chord between the two points.
111.18957696 * degrees(2 * asin(sqrt(
    pow(cos(radians(here.latitude)) * cos(radians(here.longitude))
        - cos(radians(there.latitude)) * cos(radians(there.longitude)), 2)
    + pow(cos(radians(here.latitude)) * sin(radians(here.longitude))
        - cos(radians(there.latitude)) * sin(radians(there.longitude)), 2)
    + pow(sin(radians(here.latitude)) - sin(radians(there.latitude)), 2)) / 2))
