list_transform(@words($1), lambda word: ('0x' || left(md5(word), 8))::BIGINT % 384)
