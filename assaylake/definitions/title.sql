-- Lower case, with the first character of each space-separated word in upper case.
array_to_string(list_transform(string_split(lower($1), ' '), lambda word: upper(word[1]) || word[2:]), ' ')
