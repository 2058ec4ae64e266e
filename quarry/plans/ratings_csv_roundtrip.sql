SELECT "user", item, ratings, "timestamp" FROM ratings
